"""Groups of near-duplicate documents, by an exact Jaccard join on word shingles.

Almost any two documents are at the greatest distance from each other, where pivots tell nothing.
So the space is first taken apart into islands that provably no link leaves, and these are the
regions with which the pivot join of `voronoi` starts. Nothing is sampled or capped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    isnull,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ultralake.llm import corpus, voronoi
from ultralake.llm.shingle_sets import compute_shingle_sets
from ultralake.operators.components import smallest_connected
from ultralake.operators.relational import build_lookup
from ultralake.sources import scratch


def near_duplicate_groups(
    documents: DataFrame,
    percent: int = 75,
    shingle_words: int = 5,
    region_size: int = 1024,
) -> DataFrame:
    """Per row: `doc_id`, `n_shingles`, `component_id`, `n_links`, `kept` and `row_key`.

    Two rows are linked if their sets of shingles have a Jaccard similarity of `percent` or more,
    as repeated rows do. A text of fewer words is one shingle; a text without words, or null, has
    none and is linked with nothing. `component_id` is the smallest id that links lead to, null ids
    aside, and `kept` marks one row with that id per component. Runs several jobs when called.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    sets = compute_shingle_sets(documents, shingle_words)
    linked = _find_linked_components(
        _filter_candidates(sets.atoms, percent), percent, region_size
    )
    nodes = sets.nodes.join(linked, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    first = F.min(struct(isnull("doc_id"), "doc_id", "node")).alias("first")
    groups = nodes.join(build_lookup(nodes, ["root"], first), "root").select(
        "fingerprint", "first", (zeroifnull("links") + col("copies") - 1).alias("links")
    )
    alone = col("size") == 0
    return sets.documents.join(groups, "fingerprint").select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(alone, col("doc_id")).otherwise(col("first.doc_id")).alias("component_id"),
        when(alone, 0).otherwise(col("links")).alias("n_links"),
        (alone | (col("row") == col("first.node"))).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(documents: DataFrame, **settings) -> DataFrame:
    """The document with the smallest id of each group, with all its columns."""
    return corpus.keep_by_row_key(
        documents, near_duplicate_groups(documents, **settings).filter("kept")
    )


def _filter_candidates(atoms: DataFrame, percent: int) -> DataFrame:
    """The sets of which enough is `shared` for them to have a partner, with atoms rarest first."""
    rarest_first = sort_array(collect_list(struct("frequency", "atom", "weight")))
    sets = atoms.groupBy("node", "size", "copies").agg(
        rarest_first.alias("all"), F.sum("weight").alias("shared")
    )
    sets = sets.filter(100 * col("shared") >= percent * col("size"))
    sets = sets.withColumns({"atoms": col("all.atom"), "weights": col("all.weight")})
    template = concat_ws(":", col("atoms")[0], xxhash64("size", "atoms"))
    return scratch.materialize(
        sets.drop("all").withColumn("template", template), "candidates"
    )


def _find_linked_components(
    candidates: DataFrame, percent: int, region_size: int
) -> DataFrame:
    """Each `node` with the `root` of its component, if it has `links` to other sets, and those.

    Sets of one size that differ only in shingles of their own, like pages from one template, are
    equally far from every other set. So one of them stands for all in the join.
    """
    templates = candidates.groupBy("template", "size", "shared", "atoms", "weights")
    templates = templates.agg(
        F.min("node").alias("node"), F.sum("copies").alias("copies")
    )
    templates = scratch.materialize(templates, "templates")
    found = voronoi.join_regions(
        _partition_into_regions(templates, percent, region_size), percent, region_size
    )
    found = scratch.materialize(found.hint("rebalance"), "links")

    shared = col("shared")
    outward = zeroifnull("links")
    is_close = 100 * shared >= percent * (2 * col("size") - shared)
    outcomes = (
        templates.join(smallest_connected(found.select("node", "root")), "node", "left")
        .join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .select(
            "template",
            when(is_close | (outward > 0), coalesce("root", "node")).alias("root"),
            outward.alias("outward"),
            when(is_close, col("copies")).alias("alike"),
        )
    )
    links = col("outward") + zeroifnull(col("alike") - col("copies"))
    return candidates.join(outcomes, "template").select(
        "node", "root", links.alias("links")
    )


def _prefix_length(percent: int) -> Column:
    """How many of a set's atoms could be the first that it has in common with a partner.

    A set shares at least `percent` of its shingles with a partner, so the first common one comes
    before that share of either set is all that is left (the prefix filter).
    """
    spare = 100 * col("shared") - percent * col("size")

    def count_if_early(so_far: Column, weight: Column) -> Column:
        early = so_far.early + (100 * so_far.passed <= spare).cast("int")
        return struct(early.alias("early"), (so_far.passed + weight).alias("passed"))

    start = struct(lit(0).alias("early"), lit(0).cast("long").alias("passed"))
    return aggregate("weights", start, count_if_early).early


def _partition_into_regions(
    sets: DataFrame, percent: int, region_size: int
) -> DataFrame:
    """The sets that may have a partner, in regions such that every two partners meet once.

    As a rule a region is an island: a component of sets that share early atoms. A large island that
    is only a loose web, as pages made of quotations form, becomes one region per early atom.
    """
    early = sets.select(
        "node", explode(F.slice("atoms", 1, _prefix_length(percent))).alias("atom")
    )
    uses = early.groupBy("atom").agg(
        F.min("node").alias("root"), count("*").alias("sets")
    )
    uses = scratch.materialize(uses.filter(col("sets") > 1), "early-atoms")
    stars = smallest_connected(early.join(uses, "atom").select("node", "root"))
    islands = stars.union(stars.select("root", "root").distinct()).toDF(
        "node", "region"
    )

    pairs = uses.groupBy(col("root").alias("node")).agg(
        F.sum(col("sets") ** 2).alias("pairs")
    )
    is_loose = (count("*") > region_size) & (F.sum("pairs") < (count("*") / 2) ** 2)
    kinds = build_lookup(
        islands.join(pairs, "node", "left"), ["region"], is_loose.alias("is_loose")
    )
    places = when(col("is_loose"), _prefix_length(percent)).otherwise(1)
    region = when(col("is_loose"), get("atoms", "passed")).otherwise(col("region"))
    return (
        sets.join(islands.join(kinds, "region"), "node")
        .withColumn("passed", explode(sequence(lit(0), places - 1)))
        .select(region.alias("region"), *voronoi.MEMBER_COLUMNS)
    )
