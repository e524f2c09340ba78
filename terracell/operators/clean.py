"""Cleaning of the environmental panel: parse, mask, interpolate, fill with medians.

All steps run per source file (every window and median is keyed by ``source``), so a December gap never
borrows the next file's January.

Interpolation is positional: the k-th missing value between two present ones at row positions ``a`` and
``b`` gets the straight-line value at its own position, whatever the date spacing; leading and trailing
gaps copy the nearest present value. Usual cells are windowed as a whole. Large ones are computed in *chunks*
so a cell holding a large share of all rows never lands in one task: rows are windowed per
``(source, grid_id, date, line block)``, each chunk is summarised (row count, first and last present value), the
chunk summaries are scanned per cell, and the result is joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terracell.functions.parsing import parse_decimal, parse_iso_date
from terracell.operators.quantiles import exact_quantiles
from terracell.operators.scratch import materialize
from terracell.sources.schemas import MEASURES

SENTINEL = -999.0
TEMPERATURE_RANGE = (10.0, 60.0)
PANEL_OUTPUT = ["system_index", "source", "line_no", "grid_id", "obs_date", "year", "month", "lat", "lon",
                *MEASURES, "slope", "elevation"]
NULL_DATE_KEY = 2147483647  # sorts rows without a valid date after every dated row
LINE_BLOCK = 65536
TASK_ROWS = 250_000  # rows that one task sorts while interpolating, however large the panel is
CLEANING_INPUT = ["source", "line_no", "grid_id", "date", "month", *MEASURES]  # what the values of the measures depend on


def parse_panel(raw: DataFrame) -> DataFrame:
    """Read exported text as typed values: measures as numbers, ``date`` as ``obs_date`` (NULL when invalid)."""
    cols = [F.col(c) for c in raw.columns if c not in MEASURES and c != "date"]
    return raw.select(*cols, parse_iso_date(F.col("date")).alias("obs_date"),
                      *[parse_decimal(F.col(m)).alias(m) for m in MEASURES if m in raw.columns])


def mask_rule(measure: str, value):
    """Condition under which a parsed reading is masked: the sentinel, and for temperature the range rule."""
    cond = value == F.lit(SENTINEL)
    if measure == "lst_celsius":
        lo, hi = TEMPERATURE_RANGE
        cond = cond | (value < F.lit(lo)) | (value > F.lit(hi))
    return cond


def mask_panel(parsed: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Masked readings become NULL; ``_masked_<m>`` flags which values a rule removed."""
    out = parsed
    for m in measures:
        rule = mask_rule(m, F.col(m))
        out = out.withColumn(f"_masked_{m}", F.coalesce(rule, F.lit(False)))
        out = out.withColumn(m, F.when(~F.col(f"_masked_{m}"), F.col(m)))
    return out


def interpolate_positional(df: DataFrame, group: Sequence[str], measures: Sequence[str],
                           date_col: str = "obs_date", line_col: str = "line_no",
                           line_block: int = LINE_BLOCK, reuse=materialize) -> DataFrame:
    """Linear interpolation by row position within each group, ordered by date (NULLs last) then line.

    Rows whose group key has a NULL are returned unchanged. Output keeps every input column.
    Groups of more than ``line_block`` rows are cut into chunks. ``reuse`` materializes what is read twice.
    """
    group = list(group)
    keyed = F.lit(True)
    for g in group:
        keyed = keyed & F.col(g).isNotNull()
    passthrough = df.where(~keyed)
    rows = df.where(keyed)
    sizes = reuse(rows.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")))
    usual, most = sizes.agg(F.sum(F.when(F.col("_n") <= line_block, F.col("_n"))), F.max("_n")).first()
    tasks = task_count(df, usual or 0)
    if (most or 0) <= line_block:
        return interpolate_whole(rows, group, measures, date_col, line_col, tasks).unionByName(passthrough)
    large = sizes.where(F.col("_n") > line_block).select(*group)
    whole = interpolate_whole(rows.join(F.broadcast(large), group, "left_anti"), group, measures, date_col, line_col, tasks)
    chunked = interpolate_chunks(rows.join(F.broadcast(large), group, "left_semi"), group, measures, date_col, line_col,
                                 line_block, reuse)
    return whole.unionByName(chunked).unionByName(passthrough)


def task_count(df: DataFrame, rows: int) -> int:
    """How many tasks ``rows`` are dealt to: a task's share doesn't grow with the panel."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS))


def present_value(position: str, measure: str):
    """A measure's value with its position, or NULL where the value is missing."""
    return F.when(F.col(measure).isNotNull(), F.struct(F.col(position).alias("p"), F.col(measure).alias("v")))


def between(measure: str, position, prev, nxt):
    """The value itself, else the one on the line between its neighbours, else the only neighbour's."""
    line = prev["v"] + (nxt["v"] - prev["v"]) / (nxt["p"] - prev["p"]).cast("double") * (position - prev["p"])
    return F.coalesce(F.col(measure), line, prev["v"], nxt["v"])


def interpolate_whole(rows: DataFrame, group: Sequence[str], measures: Sequence[str], date_col: str, line_col: str,
                      tasks: int) -> DataFrame:
    """Interpolation of groups that fit in one task, by one shuffle and two sorts.

    Only missing values look for their neighbours, so that the rows stay short between the sorts.
    """
    in_order = Window.partitionBy(*group).orderBy(F.col(date_col).asc_nulls_last(), line_col)
    up = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    down = Window.partitionBy(*group).orderBy(F.col("_pc").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def nearest(measure: str, window):
        p, v = [F.last(c, ignorenulls=True).over(window) for c in (f"_at_{measure}", measure)]
        return F.when(F.col(measure).isNull(), F.struct(p.alias("p"), v.alias("v")))

    numbered = rows.repartition(tasks, *group).withColumn("_pc", F.row_number().over(in_order))
    placed = numbered.withColumns({f"_at_{m}": F.when(F.col(m).isNotNull(), F.col("_pc")) for m in measures})
    near = placed.withColumns({f"_lp_{m}": nearest(m, up) for m in measures}).withColumns({f"_ln_{m}": nearest(m, down) for m in measures})
    filled = {m: between(m, F.col("_pc"), F.col(f"_lp_{m}"), F.col(f"_ln_{m}")) for m in measures}
    return near.withColumns(filled).select(*rows.columns)


def interpolate_chunks(df: DataFrame, group: Sequence[str], measures: Sequence[str], date_col: str, line_col: str,
                       line_block: int, reuse) -> DataFrame:
    """Interpolation of groups of any size, by chunks of one date and line block."""
    rows = df.withColumns({
        "_ck_d": F.coalesce(F.datediff(F.col(date_col), F.lit("1970-01-01").cast("date")), F.lit(NULL_DATE_KEY)),
        "_ck_l": F.floor(F.col(line_col) / F.lit(line_block)),
    })
    chunk = [*group, "_ck_d", "_ck_l"]

    w_pos = Window.partitionBy(*chunk).orderBy(line_col)
    rows = rows.withColumn("_pc", F.row_number().over(w_pos) - 1)
    w_up = w_pos.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_dn = Window.partitionBy(*chunk).orderBy(F.col("_pc").desc()).rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
    local = {}
    for m in measures:
        present = present_value("_pc", m)
        local[f"_lp_{m}"] = F.last(present, ignorenulls=True).over(w_up)
        local[f"_ln_{m}"] = F.last(present, ignorenulls=True).over(w_dn)
    rows = reuse(rows.withColumns(local))

    summary_aggs = [F.count(F.lit(1)).alias("_n")]
    for m in measures:
        present = present_value("_pc", m)
        summary_aggs += [F.min(present).alias(f"_cf_{m}"), F.max(present).alias(f"_cl_{m}")]
    chunks = rows.groupBy(*chunk).agg(*summary_aggs)
    c_order = Window.partitionBy(*group).orderBy("_ck_d", "_ck_l")
    before = c_order.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*group).orderBy(F.col("_ck_d").desc(), F.col("_ck_l").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    scans = {}
    for m in measures:
        last_g = F.when(F.col(f"_cl_{m}").isNotNull(), F.struct((F.col("_off") + F.col(f"_cl_{m}.p")).alias("p"),
                                                                 F.col(f"_cl_{m}.v").alias("v")))
        first_g = F.when(F.col(f"_cf_{m}").isNotNull(), F.struct((F.col("_off") + F.col(f"_cf_{m}.p")).alias("p"),
                                                                  F.col(f"_cf_{m}.v").alias("v")))
        scans[f"_gp_{m}"] = F.last(last_g, ignorenulls=True).over(before)
        scans[f"_gn_{m}"] = F.last(first_g, ignorenulls=True).over(after)
    chunks = chunks.withColumns(scans).select(*chunk, "_off", *scans.keys())

    joined = rows.join(chunks, on=chunk, how="inner")
    pos = F.col("_off") + F.col("_pc")
    filled = {}
    for m in measures:
        lp, ln = F.col(f"_lp_{m}"), F.col(f"_ln_{m}")
        prev = F.coalesce(F.when(lp.isNotNull(), F.struct((F.col("_off") + lp["p"]).alias("p"), lp["v"].alias("v"))),
                          F.col(f"_gp_{m}"))
        nxt = F.coalesce(F.when(ln.isNotNull(), F.struct((F.col("_off") + ln["p"]).alias("p"), ln["v"].alias("v"))),
                         F.col(f"_gn_{m}"))
        filled[m] = between(m, pos, prev, nxt)
    return joined.withColumns(filled).select(*df.columns)


def measure_medians(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """``median`` of each measure per group, as rows of ``keys`` and ``measure``.

    Measures are taken one by one: with many groups at once, Spark sorts all values before it sketches them. Each
    measure's few medians are written before the next is ranked, so that no task ranks several measures at once.
    """
    values = [df.select(*keys, F.lit(m).alias("measure"), F.col(m).alias("value")) for m in measures]
    medians = [materialize(exact_quantiles(v, [*keys, "measure"], "value", {"median": 0.5}).drop("n")) for v in values]
    return reduce(DataFrame.unionByName, medians)


def fill_with_medians(df: DataFrame, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """Fill NULL measures with the median of that measure over rows sharing ``keys`` (NULL keys never match).

    Medians are only worked out for measures that lack a value somewhere.
    """
    keys = list(keys)
    known = reduce(and_, [F.col(k).isNotNull() for k in keys])
    missing = df.agg(*[F.count_if(known & F.col(m).isNull()).alias(m) for m in measures]).first()
    measures = [m for m in measures if missing[m]]
    if not measures:
        return df
    wide = measure_medians(df, keys, measures).groupBy(*keys).pivot("measure", list(measures)).agg(F.first("median"))
    # Written first, the few medians are known to be small: they go to the rows, and the rows stay where they are.
    wide = materialize(wide.select(*keys, *[F.col(m).alias(f"_med_{m}") for m in measures]))
    joined = df.join(wide, on=keys, how="left")
    return joined.withColumns({m: F.coalesce(F.col(m), F.col(f"_med_{m}")) for m in measures}).drop(
        *[f"_med_{m}" for m in measures])


def clean_panel_frame(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """The panel with the given measures masked and gap-filled; other measures are left out."""
    interpolated = materialize(interpolated_panel(raw, measures))
    seasonal = fill_with_medians(interpolated, ["source", "month"], measures)
    return fill_with_medians(seasonal, ["source"], measures)


def masked_panel(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """The parsed and masked panel with only the columns that cleaning needs (wide text never enters the shuffles)."""
    other = [c for c in PANEL_OUTPUT if c not in MEASURES and c != "obs_date"]
    return mask_panel(parse_panel(raw.select(*[c for c in [*other, *measures, "date"] if c in raw.columns])), measures)


def interpolated_panel(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Masked and interpolated panel, before any median fill."""
    masked = masked_panel(raw, measures).drop(*[f"_masked_{m}" for m in measures])
    return interpolate_positional(masked, ["source", "grid_id"], measures)


def clean_panel(raw: DataFrame, measures: Sequence[str] = MEASURES, columns: Sequence[str] = PANEL_OUTPUT) -> DataFrame:
    """The cleaned panel: one row per raw row, with each of the given measures masked and gap-filled.

    Other columns than those listed are neither shuffled nor written on the way.
    """
    wanted = [c for c in PANEL_OUTPUT if c in columns and (c not in MEASURES or c in measures)]
    needed = raw.select(*[c for c in raw.columns if c in CLEANING_INPUT or c in wanted])
    return clean_panel_frame(needed, measures).select(*wanted)


def imputation_report(raw: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Per source and measure: rows, masked values, missing before and after filling, values imputed.

    One pass over the raw panel is enough: the last filling step gives every row its source's median, so a value
    stays missing only where the whole source has none, or where the row names no source.
    """
    aggs = [F.count(F.lit(1)).alias("total_rows")]
    for m in measures:
        aggs.append(F.struct(F.lit(m).alias("measure"), F.count_if(F.col(f"_masked_{m}")).alias("masked"),
                             F.count_if(F.col(m).isNull()).alias("missing_before")).alias(m))
    counts = masked_panel(raw, measures).groupBy("source").agg(*aggs)
    long = counts.select("source", "total_rows", F.inline(F.array(*measures)))
    unfilled = F.col("source").isNull() | (F.col("missing_before") == F.col("total_rows"))
    return (long.withColumn("final_missing", F.when(unfilled, F.col("missing_before")).otherwise(F.lit(0)))
            .select("source", "measure", "total_rows", "masked", "missing_before",
                    (F.col("missing_before") - F.col("final_missing")).alias("imputed"), "final_missing"))
