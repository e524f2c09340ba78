import random

import pytest
from pyspark.sql import functions as F

from terracell.operators.fuzzy import similar_names
from terracell.operators.geocode import with_normalized_parts
from terracell.plans.geocoding import geocode_tolerant
from terracell.sources.tables import read_table


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def misspell(rng, name, edits):
    for _ in range(edits):
        i = rng.randrange(len(name) + 1)
        name = rng.choice([name[:i] + name[i + 1:], name[:i] + rng.choice("aമ") + name[i:], name[:i] + "z" + name[i + 1:]])
    return name


def test_similar_names_equal_comparing_all_pairs(spark):
    rng = random.Random(6)
    known = {"".join(rng.choices("ab cമ", k=rng.choice([1, 2, 4, 7, 20, *range(37, 47), 90]))) for _ in range(150)} | {"a" * 41, "a" * 43, "a" * 44}
    asked = {misspell(rng, name, rng.randint(0, 3)) for name in sorted(known)} | {"", "a", "a" * 42}
    found = similar_names(spark.createDataFrame([(a,) for a in asked], "asked string"), spark.createDataFrame([(k,) for k in known], "known string"), F.lit(2))
    want = {(a, k, edit_distance(a, k)) for a in asked for k in known if abs(len(a) - len(k)) <= 2}
    assert {tuple(r) for r in found.collect()} == {w for w in want if w[2] <= 2}


def test_lists_of_name_forms_are_never_broadcast(spark):
    names = spark.createDataFrame([("a name",), ("another name",)], "known string")
    pairs = similar_names(names.withColumnRenamed("known", "asked"), names, F.lit(2))
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def plain_search(p, r, d, gazetteer):
    answers = {g.query: g for g in gazetteer if g.lat is not None and g.lon is not None}
    queries = [", ".join(x) for x in ([p, r, d, "Kerala, India"], [p, d, "Kerala, India"], [p, "Kerala, India"], [r, d, "Kerala, India"], [d, "Kerala, India"])]
    ladder = next(((answers[q].lat, answers[q].lon, i) for i, q in enumerate(queries, 1) if q in answers), None)
    if ladder and ladder[2] <= 3:
        return (*ladder, None, None)
    near = [(edit_distance(p, g.known), d not in g.query.lower(), g.query, g) for g in gazetteer if g.query in answers and g.known and abs(len(g.known) - len(p)) <= 2]
    near = [n for n in near if n[0] <= 2 and n[0] * 5 <= len(p)]
    if near:
        edits, _, _, g = min(near, key=lambda n: n[:3])
        return g.lat, g.lon, 0, g.known, edits
    return (*(ladder or (None, None, None)), None, None)


@pytest.mark.parametrize("drop", [0, 2])
def test_tolerant_geocoding_equals_plain_search(spark, data_root, drop):
    places, gazetteer = read_table(spark, f"{data_root}/odd", "places"), read_table(spark, f"{data_root}/odd", "gazetteer")
    parts = with_normalized_parts(places).withColumn("_p", F.concat(F.expr(f"left(_p, {drop})"), F.expr(f"substring(_p, {drop + 2 if drop else 1})")))
    known = with_normalized_parts(gazetteer.withColumns({"range": F.lit(""), "district": F.lit("")}), "name").withColumnRenamed("_p", "known").collect()
    rows = parts.collect()
    found = sorted((tuple(r) for r in geocode_tolerant(parts, gazetteer).collect()), key=repr)
    assert found == sorted(((r.place_id, r._p, *plain_search(r._p, r._r, r._d, known)) for r in rows), key=repr)
    assert drop == 0 or any(f[4] == 0 for f in found)
