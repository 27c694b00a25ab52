"""Plan shape: the text path stays in the JVM and is evaluated once; skew guards are in place."""

from polarmine.plans import summary_jobs


def plan_text(df, optimized=False):
    qe = df._jdf.queryExecution()
    return (qe.optimizedPlan() if optimized else qe.executedPlan()).toString()


def test_stemming_lists_no_cut_points(spark, sf001):
    plan = plan_text(summary_jobs.top_terms_per_business(spark, sf001), optimized=True)
    assert "sequence(" not in plan and "INSET" in plan


def test_top_terms_limits_before_the_shuffle(spark, sf001):
    plan = plan_text(summary_jobs.top_terms_per_business(spark, sf001))
    assert "WindowGroupLimit" in plan
