"""DataFrame operators: preparation, evaluation, bias, neighbours and tuning analytics."""
