"""Reruns with changed input, batch ids as given, partition-free splits and value ranges."""

import datetime as dt
from quarry.plans.messages import spam_naive_bayes_rows


def test_naive_bayes_has_both_labels_for_messages_of_one(spark):
    """Made-up messages that are all ham."""
    messages = spark.createDataFrame([("ham", "see you soon"), ("ham", "call later")], "class string, text string")
    rows = spam_naive_bayes_rows(messages).collect()
    priors = {r.label: round(r.log_prior, 6) for r in rows}
    assert priors == {"ham": -0.287682, "spam": -1.386294}
