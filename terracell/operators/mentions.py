"""Place mentions by dictionary matching: a greedy longest-match scan over word tokens.

Every item's text is split into word tokens; all 1- to 3-token runs are joined against the distinct
dictionary names (an equi-join, so the dictionary can be any size). Per item, the candidate matches are
scanned left to right with ``aggregate``: at each token the longest run matching a name is emitted and the
scan continues after it. The per-item candidate list is bounded by the item's token count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terracell.functions.text import DISTRICTS, GENERIC_PLACE_WORDS, words

MAX_RUN = 3


def token_runs(items: DataFrame, key: Sequence[str], text: str = "text", max_run: int = MAX_RUN) -> DataFrame:
    """One row per (item, start token, run length) with the run's tokens joined by single spaces."""
    toks = items.select(*key, words(F.col(text)).alias("_tok"))
    starts = toks.select(*key, "_tok", F.posexplode("_tok").alias("token_pos", "_t0"))
    runs = starts.select(*key, "_tok", "token_pos", F.explode(F.sequence(F.lit(1), F.lit(max_run))).alias("run"))
    runs = runs.where(F.col("token_pos") + F.col("run") <= F.size("_tok"))
    return runs.select(*key, F.col("token_pos").cast("int").alias("token_pos"), "run",
                       F.array_join(F.slice("_tok", F.col("token_pos") + 1, F.col("run")), " ").alias("gram"))


def greedy_mentions(items: DataFrame, names: DataFrame, key: Sequence[str], text: str = "text",
                    drop: Sequence[str] = (*GENERIC_PLACE_WORDS, *DISTRICTS)) -> DataFrame:
    """``key, token_pos, mention``: surviving greedy longest matches of dictionary ``names`` (column ``name``)."""
    key = list(key)
    dictionary = names.where(F.col("name").isNotNull()).select(F.col("name").alias("gram")).distinct()
    # A semi join can send only the dictionary to every task, never the runs, of which there are many times more than items.
    hits = token_runs(items, key, text).join(dictionary, "gram", "left_semi")
    cands = hits.groupBy(*key).agg(F.array_sort(F.collect_list(
        F.struct("token_pos", (-F.col("run")).alias("neg_run"), "gram"))).alias("_c"))
    empty = F.filter(F.col("_c"), lambda m: F.lit(False))
    init = F.struct(F.lit(0).alias("next"), empty.alias("out"))

    def step(acc, m):
        take = m["token_pos"] >= acc["next"]
        return F.when(take, F.struct((m["token_pos"] - m["neg_run"]).alias("next"),
                                     F.concat(acc["out"], F.array(m)).alias("out"))).otherwise(acc)

    chosen = cands.select(*key, F.explode(F.aggregate("_c", init, step, lambda acc: acc["out"])).alias("m"))
    out = chosen.select(*key, F.col("m.token_pos").alias("token_pos"), F.col("m.gram").alias("mention"))
    return out.where(~F.col("mention").isin(list(drop)))


def top_mention(mentions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Most frequent mention per item; ties go to the lowest name in code-point order."""
    counts = mentions.groupBy(*key, "mention").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(*key).agg(F.min_by("mention", F.struct((-F.col("_n")).alias("n"), "mention"))
                                    .alias("location_name"))
