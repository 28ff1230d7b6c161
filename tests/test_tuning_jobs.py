"""The random search trains its trees in few Spark jobs."""

from lathe.plans.conversion import STRING_FEATURES, conversion_tuning


def test_a_trial_takes_few_jobs(spark, tmp_path):
    rows = [(i, 20 + i % 50, i % 5, 999 if i % 3 else 6, i % 3, *[f"{c}{i % (2 + k % 3)}" for k, c in enumerate(STRING_FEATURES)],
             "yes" if i % 50 > 30 or i % 7 == 0 else "no") for i in range(600)]
    names = ["contact_id", "age", "campaign", "pdays", "previous", *STRING_FEATURES, "y"]
    spark.createDataFrame(rows, names).write.parquet(str(tmp_path / "prospects.parquet"))
    tracker = spark.sparkContext.statusTracker()
    before = max(tracker.getJobIdsForGroup(None), default=-1)
    trial = conversion_tuning(spark, str(tmp_path), n_trials=1).first()
    assert trial["is_best"] and trial["objective"] > 0.5
    # One for each level of the 100 trees, and some for preparing, scoring and writing.
    assert max(tracker.getJobIdsForGroup(None)) - before <= 100 * trial["max_depth"] + 100
