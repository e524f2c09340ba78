from pyspark.sql import functions as F

from terracell.functions.text import classify_species, first_district_in, normalize_place
from terracell.operators.geocode import geocode_fallback
from terracell.operators.mentions import greedy_mentions


def test_normalize_place(spark):
    vals = ["Hill Area (near station)", "27 A / 13 B", "Ex-camp", "A–B", None, "  Two  Spaces "]
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    got = [r[0] for r in df.select(normalize_place(F.col("p"))).collect()]
    assert got == ["hill area", "27 a 13 b", "ex camp", "a–b", "", "two spaces"]


def test_species_and_district(spark):
    df = spark.createDataFrame([("tiger and elephant",), ("bison",), ("Forest Board",), ("",)], "t string")
    assert [r[0] for r in df.select(classify_species(F.col("t"))).collect()] == ["Elephant", "Gaur", "Wild Boar", "Unknown"]
    d = spark.createDataFrame([("Idukki and Wayanad",), ("wayanad",)], "t string")
    assert [r[0] for r in d.select(first_district_in(F.col("t"))).collect()] == ["Wayanad", None]


def test_greedy_longest_mentions(spark):
    # Made-up place names for the test.
    items = spark.createDataFrame([(1, "Attack at Alpha Beta Gamma near Alpha and Wayanad Kerala")], "id int, text string")
    names = spark.createDataFrame([("Alpha",), ("Alpha Beta",), ("Beta Gamma",), ("Kerala",), ("Wayanad",)], "name string")
    got = [(r["token_pos"], r["mention"]) for r in greedy_mentions(items, names, ["id"]).orderBy("token_pos").collect()]
    assert got == [(2, "Alpha Beta"), (6, "Alpha")]


def test_geocode_ladder_first_answer_wins(spark):
    places = spark.createDataFrame([(1, "Dist", "Rng", "Spot"), (2, "Dist", None, "Nowhere")],
                                   "place_id long, district string, range string, place string")
    gaz = spark.createDataFrame([("spot, Kerala, India", 9.0, 76.0), ("dist, Kerala, India", 10.0, 77.0),
                                 ("spot, rng, dist, Kerala, India", None, None)], "query string, lat double, lon double")
    got = {r["place_id"]: (r["lat"], r["long"], r["match_level"]) for r in geocode_fallback(places, gaz).collect()}
    assert got == {1: (9.0, 76.0, 3), 2: (10.0, 77.0, 5)}


def test_only_the_dictionary_of_names_is_broadcast(spark):
    items = spark.createDataFrame([(1, "Elephant near Ranni today")], "id long, text string")
    names = spark.range(1000).selectExpr("concat('Name', id) as name").unionByName(spark.createDataFrame([("Ranni",)], "name string"))
    found = greedy_mentions(items, names, ["id"])
    assert [tuple(r) for r in found.collect()] == [(1, 2, "Ranni")]
    assert "LeftSemi" in found._jdf.queryExecution().executedPlan().toString()
