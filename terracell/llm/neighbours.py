"""Near-duplicate vectors within their labels, by NN-descent over a neighbour graph.

Every vector starts with neighbours from random projections. Each round then compares the neighbours of a vector
with each other, since neighbours of neighbours are likely neighbours, and every vector keeps its best. Rounds go on
until the graph hardly changes. An audit holds the result against brute force for some vectors and, when links
are missing, doubles the length of the lists and goes on.

A list that holds links only is saturated: there may be more. Such vectors lie in dense groups, which the
links found tie together as components. Within a component all links are counted exactly, block against block,
so no list of pairs is ever written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terracell.llm.components import connected_components
from terracell.operators.scratch import Scratch

BLOCK = 1024
CELL = 256  # vectors of one label that may share a starting cell
SEEN_LINKS, MOST_QUERIES = 200, 16_000  # an audit takes more vectors until it has seen so many links
GRAPH = "node long, other long, cosine double"


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as rows of unit length in double precision."""
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def usable(vectors: DataFrame) -> DataFrame:
    """Rows that can have links: label and vector present, all components finite, and not all zero."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & F.coalesce(finite, F.lit(False))
                         & F.exists("embedding", lambda x: x != 0))


def projected(nodes: DataFrame, tables: int, bits: int, seed: int) -> DataFrame:
    """Each vector's cell in some random partitions of its label, and its place along one more random direction."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = batch.column(1).value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                unit = matrix(part.column(1))
                rng = np.random.default_rng([seed, int(length)])
                for table in range(tables):
                    side = unit @ rng.normal(size=(unit.shape[1], bits + 1))
                    cell = (side[:, :bits] > 0) @ (1 << np.arange(bits)) + (int(length) << 40) + (table << 32)
                    yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), pa.array(cell), pa.array(side[:, bits])],
                                                     names=["node", "label", "cell", "place"])

    label = nodes.schema["label"].dataType.simpleString()
    return nodes.select("node", "embedding", "label").mapInArrow(project, f"node long, label {label}, cell long, place double")


def local_join(rows: DataFrame) -> DataFrame:
    """Cosines of all pairs within each hub's list that could improve either end's neighbours.

    ``rows``: ``hub``, ``node``, ``embedding`` and ``floor``, the cosine a new neighbour of ``node`` has to beat.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in (*batches, None):
            table = pa.Table.from_batches([b for b in (rest, batch) if b is not None]) if rest or batch else None
            if table is None or not table.num_rows:
                continue
            whole = table.combine_chunks().to_batches()[0]
            hubs = whole.column(0).to_numpy()
            cuts = np.flatnonzero(np.append(True, hubs[1:] != hubs[:-1]))
            ends = np.append(cuts[1:], len(hubs))
            if batch is not None:  # the last hub may go on in the next batch
                rest = whole.slice(cuts[-1])
                cuts, ends = cuts[:-1], ends[:-1]
            if not len(cuts):
                continue
            ids, floor, unit = whole.column(1).to_numpy(), whole.column(3).to_numpy(), matrix(whole.column(2))
            found = []
            for low, high in zip(cuts, ends):
                i, j = np.triu_indices(high - low, 1)
                cosine = (unit[low:high] @ unit[low:high].T)[i, j]
                good = cosine > np.minimum(floor[low:high][i], floor[low:high][j])
                found.append((ids[low + i[good]], ids[low + j[good]], cosine[good]))
            a, b, cosine = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(np.append(a, b)), pa.array(np.append(b, a)), pa.array(np.append(cosine, cosine))],
                                             names=["node", "other", "cosine"])

    return (rows.repartition("hub").sortWithinPartitions("hub").select("hub", "node", "embedding", "floor")
            .mapInArrow(compare, GRAPH).where("node != other"))


def best(graph: DataFrame, size: int) -> DataFrame:
    """The ``size`` nearest neighbours of each node."""
    near = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    return (graph.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
            .withColumn("_n", F.row_number().over(near)).where(F.col("_n") <= size).drop("_n"))


def neighbour_graph(nodes: DataFrame, scratch: Scratch, size: int, graph: DataFrame | None, attempt: int, settled: float = 0.1) -> DataFrame:
    """Refine a neighbour graph until a round changes less than ``settled`` of it."""
    sizes = nodes.groupBy("label").agg(F.greatest(F.lit(0), F.floor(F.log2(F.count("*") / CELL))).cast("int").alias("_bits"))
    bits = sizes.agg(F.max("_bits")).first()[0] or 0
    order = Window.partitionBy("label", "cell").orderBy("place", "node")
    # A label is cut into as many cells as its own size calls for; the upper half of a cell's number tells the partition.
    own = F.expr("(cell >> 32 << 32) | (cell & ((1L << _bits) - 1))")
    cells = projected(nodes, 4, bits, attempt).join(sizes, "label").withColumn("cell", own)
    hubs = (cells.withColumn("_row", F.row_number().over(order)).withColumn("hub", F.xxhash64("label", "cell", F.floor(F.col("_row") / (2 * size))))
            .select("hub", "node"))
    floor = F.lit(-1.0)
    step = 0
    while True:
        rows = hubs.join(nodes.select("node", "embedding"), "node")
        if graph is not None:
            full = (graph.groupBy("node").agg(F.count("*").alias("_n"), F.min("cosine").alias("_low"))
                    .select("node", F.when(F.col("_n") >= size, F.col("_low")).otherwise(-1.0).alias("floor")))
            rows = rows.join(full, "node", "left").withColumn("floor", F.coalesce("floor", floor))
        else:
            rows = rows.withColumn("floor", floor)
        found = local_join(rows)
        new = scratch.save(best(found if graph is None else graph.union(found), size), f"graph-{attempt}-{step}")
        if graph is not None:
            fresh = new.join(graph, ["node", "other"], "left_anti").count()
            if fresh <= settled * new.count():
                return new
        graph, step = new, step + 1
        # A node's list goes to the node as a hub, and so do as many of the lists that hold the node.
        turn = Window.partitionBy("hub").orderBy(F.xxhash64("node", F.lit(step)))
        back = (graph.select(F.col("other").alias("hub"), "node").withColumn("_n", F.row_number().over(turn))
                .where(F.col("_n") <= size).drop("_n"))
        hubs = graph.select(F.col("node").alias("hub"), F.col("other").alias("node")).union(back).union(
            graph.select(F.col("node").alias("hub"), "node")).distinct()


def audited_recall(nodes: DataFrame, components: DataFrame, least: float, queries: int) -> float:
    """The share of true links of some vectors, chosen by a hash of their ids, whose ends share a component.

    Where links are rare, more vectors are taken, up to ``MOST_QUERIES``.
    """
    while True:
        found, total = audited_links(nodes, components, least, queries)
        if total >= SEEN_LINKS or queries >= min(MOST_QUERIES, nodes.count()):
            return found / total if total else 1.0
        queries *= 4


def audited_links(nodes: DataFrame, components: DataFrame, least: float, queries: int) -> tuple[int, int]:
    """How many true links of some vectors have both ends in one component, and how many there are."""
    sample = nodes.select("node", "embedding", "label").orderBy(F.xxhash64("node"), "node").limit(queries).collect()
    groups: dict[tuple, tuple[np.ndarray, np.ndarray]] = {}
    for key in {(r.label, len(r.embedding)) for r in sample}:
        own = [r for r in sample if (r.label, len(r.embedding)) == key]
        groups[key] = np.array([r.node for r in own]), matrix(pa.array([r.embedding for r in own], pa.list_(pa.float64())))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, lengths = np.array(batch.column(2).to_pylist()), batch.column(1).value_lengths().to_numpy()
            for (label, length), (ids, unit) in groups.items():
                part = batch.filter(pa.array((labels == label) & (lengths == length)))
                if part.num_rows:
                    i, j = np.nonzero(matrix(part.column(1)) @ unit.T >= least)
                    yield pa.RecordBatch.from_arrays([pa.array(part.column(0).to_numpy()[i]), pa.array(ids[j])], names=["a", "b"])

    links = nodes.select("node", "embedding", "label").mapInArrow(compare, "a long, b long").where("a != b")
    for end in ("a", "b"):
        links = (links.join(components.select(F.col("node").alias(end), F.col("component").alias(f"_{end}")), end, "left")
                 .withColumn(f"_{end}", F.coalesce(f"_{end}", end)))
    found, total = links.agg(F.sum(F.expr("int(_a = _b)")), F.count("*")).first()
    return found or 0, total


def links_within(members: DataFrame, least: float) -> DataFrame:
    """``node`` and ``n``: how many vectors of its component (copies and itself included) each node links with."""
    blocks = F.ceil(F.col("_size") / BLOCK).cast("int")
    sizes = members.groupBy("component").agg(F.count("*").alias("_size"))
    packed = (members.join(sizes, "component").withColumn("_blocks", blocks)
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("_blocks")).cast("int"))
              .groupBy("component", "block").agg(F.first("_blocks").alias("_blocks"), F.collect_list(F.struct("node", "copies", "embedding")).alias("rows"))
              .select("component", "block", "_blocks", F.col("rows.node").alias("ids"), F.col("rows.copies").alias("copies"),
                      F.flatten("rows.embedding").alias("flat")))
    left = packed.select("component", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("block"), "ids", "flat")
    right = packed.select("component", "block", "copies", F.col("flat").alias("other"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, flat, copies, other = (batch.column(i)[row].values for i in range(4))
                shape = lambda values, n: matrix(pa.FixedSizeListArray.from_arrays(values, len(values) // n))
                near = shape(flat, len(ids)) @ shape(other, len(copies)).T >= least
                yield pa.RecordBatch.from_arrays([ids, pa.array(near @ copies.to_numpy())], names=["node", "n"])

    return (left.join(right, ["component", "block"]).select("ids", "flat", "copies", "other")
            .mapInArrow(count, "node long, n long").groupBy("node").agg(F.sum("n").alias("n")))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93, size: int = 12, recall: float = 0.99, queries: int = 1000) -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept`` (it is its component's smallest id).

    Vectors link when their labels are equal and their cosine is at least ``least``. Missing, zero or non-finite
    vectors, and those without a label, stay alone. Equal vectors are compared once and counted as often as they
    occur.
    """
    scratch = Scratch(vectors.sparkSession, "neighbours")
    rows = vectors.select("vec_id", "embedding", "label")
    nodes = scratch.save(usable(rows).groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes")
    graph, attempt = None, 0
    while True:
        graph = neighbour_graph(nodes, scratch, size, graph, attempt)
        links = graph.where(F.col("cosine") >= least).select(F.col("node").alias("a"), F.col("other").alias("b"))
        components = connected_components(links, scratch, f"components-{attempt}")
        if audited_recall(nodes, components, least, queries) >= recall:
            break
        size, attempt = 2 * size, attempt + 1
    whole = components.union(components.select("component", "component").distinct())
    members = nodes.join(whole, "node")
    counted = links_within(members, least)
    result = scratch.save(nodes.join(whole, "node", "left").join(counted, "node", "left").select(
        "label", "embedding", F.coalesce("component", "node").alias("component_id"),
        (F.coalesce("n", "copies") - 1).alias("n_links")), "result")
    scratch.keep_only("result")
    return (rows.join(result, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
