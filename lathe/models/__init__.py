"""Trainers and fitted models built on MLlib, plus the few algorithms MLlib lacks."""
