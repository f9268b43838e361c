from cellsieve.training import logistic


def max_constraint_count(plan) -> int:
    """Return the maximum number of constraints Spark infers for any node of a logical plan."""
    children = plan.children()
    child_counts = [
        max_constraint_count(children.apply(i)) for i in range(children.size())
    ]
    return max([plan.validConstraints().size(), *child_counts])


def test_update_plan_constraints_do_not_grow_exponentially_with_history(
    spark, monkeypatch
):
    monkeypatch.setattr(logistic, "materialize", lambda df: df)
    texts_df = spark.createDataFrame(
        [("a b", 0), ("b c", 1)], "text string, target int"
    )
    corpus = logistic._Corpus(texts_df)
    updated_df = corpus.moved(
        corpus.start,
        " + ".join(logistic.GRADIENT_COLUMNS + logistic.WEIGHT_DELTA_COLUMNS),
        0.1,
    )
    assert max_constraint_count(updated_df._jdf.queryExecution().analyzed()) < 10 * len(
        logistic.NUMERIC_COLUMNS
    )
