import random
from datetime import date

import pytest

from terracell.plans import confidence

SCHEMA = "id long, feed string, place string, month date, label string"
MONTH = date(2020, 1, 1)


def test_reliabilities_and_labels_are_found_from_agreement_alone(spark):
    """Planted labels, of which each feed reports a known share rightly."""
    rng, labels = random.Random(9), confidence.LABELS
    planted, truth, rows = {"a": 0.95, "b": 0.8, "c": 0.6}, {}, []
    for i in range(3000):
        truth[i] = rng.choice(labels)
        for feed, right in planted.items():
            if rng.random() < 0.8:
                vote = truth[i] if rng.random() < right else rng.choice([x for x in labels if x != truth[i]])
                rows.append((i, feed, str(i), MONTH, vote))
    events = spark.createDataFrame(rows, SCHEMA)
    learned = confidence.learn_reliability(confidence.feed_votes(events), labels)
    assert learned == pytest.approx(planted, abs=0.04)
    scored = confidence.score_labels(events).collect()
    for low, high in [(0.0, 0.2), (0.4, 0.8), (0.9, 1.01)]:  # scores mean what they say
        own = [r for r in scored if low <= r.confidence < high]
        assert sum(truth[r.id] == r.label for r in own) / len(own) == pytest.approx(sum(r.confidence for r in own) / len(own), abs=0.05)


def test_agreement_raises_and_contradiction_lowers_confidence(spark):
    rows = [(1, "a", "alone", MONTH, "Tiger"), (2, "a", "both", MONTH, "Tiger"), (3, "b", "both", MONTH, "Tiger"), (4, "a", "odds", MONTH, "Tiger"), (5, "b", "odds", MONTH, "Gaur"),
            (6, "a", "all", MONTH, "Tiger"), (7, "b", "all", MONTH, "Tiger"), (8, "c", "all", MONTH, "Tiger"), (9, "a", "alone", None, "Tiger"),
            (10, "a", "both", MONTH, "Unknown"), (11, "a", None, MONTH, None), (12, "a", "both", MONTH, "Tiger")]
    found = {r.id: r for r in confidence.score_labels(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[4].confidence < found[1].confidence < found[2].confidence < found[6].confidence < 1
    assert found[9].confidence == pytest.approx(found[1].confidence) and found[12].confidence == found[2].confidence
    assert found[10].confidence == found[11].confidence == 0 and (found[6].agree, found[4].differ, found[12].agree) == (2, 1, 1)
    assert confidence.score_labels(spark.createDataFrame([], SCHEMA)).count() == 0
