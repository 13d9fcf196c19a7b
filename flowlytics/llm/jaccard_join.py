"""An exact Jaccard similarity self-join of documents on their sets of word shingles.

This is a grouped prefix join: documents with the same size and prefix form a group, the filters are
applied to pairs of groups, and the pairs that pass are expanded to members and verified. See
Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012).

Candidate pairs are never shuffled. Identical sets are deduplicated first. Each prefix shingle
shared by at least two remaining sets selects its most representative group as a centre. Groups with
the same centre form a *cell*, so every matching pair has a cell in common. Each cell is joined in
tiles of bounded size. In a large cell, members connected to the centre are resolved in a first
pass, and only the unresolved (*open*) members are compared with all the rest.

Words are split on ASCII whitespace, with A to Z lowercased. Shingles are compared by their 64-bit
hashes.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlytics.llm.arrays import as_bytes, map_bytes, pack
from flowlytics.llm.frames import LookupTable, deduplicate_by_key, select_columns_like
from flowlytics.llm.jaccard_tiles import Tile
from flowlytics.llm.shingle_prefixes import shared_prefixes, compute_shingle_stats
from flowlytics.llm.words import hash_shingles
from flowlytics.operators.components import connected_components

# Flipped in a document's id to identify its earlier text. Sequential ids never reach this bit.
_SURROGATE_ID_BIT = 2**62


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if ``100 * intersection >= percent * union`` of their shingle sets.

    A text with fewer than ``shingle_words`` words forms a single shingle. Each task joins two
    blocks, each limited to about ``block_shingles`` shingles or ``block_documents`` documents;
    these two settings bound memory and don't affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    block_shingles: int = 2**19
    block_documents: int = 256

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and the similarity must be from 1 to 100."
            )


DEFAULT_SIMILARITY = SimilarityConfig()


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id)``, labelling each component by its minimum id.

    A text that is null or has no words has no shingles and matches nothing. Rows with the same id
    are deduplicated to the greatest text, and rows with a null id are dropped. Columns other than
    ``doc_id`` and ``text`` are ignored, and empty input gives an empty result.
    """
    join = _JaccardJoin(docs, similarity)
    components = LookupTable(_min_id_per_component(join.stars()))
    return components.join_to(join.membership, ["set_id"], "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "set_id").alias("component_id")
    )


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = DEFAULT_SIMILARITY
) -> tuple[DataFrame, DataFrame]:
    """Return matching pairs of distinct sets ``(a, b, overlap, union)``, and ``(doc_id, set_id)``.

    A set is identified by its minimum document id, and ``a < b``. Nulls and duplicate ids are
    handled as in ``cluster_near_duplicates``, which is preferable when many documents are all
    similar to each other.
    """
    join = _JaccardJoin(docs, similarity)
    return join.all_links(), join.membership.select("doc_id", "set_id")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_SIMILARITY,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the minimum id in each cluster, plus all rows with a null id.

    ``earlier`` holds the pre-edit ``(doc_id, text)`` of some documents. Two documents then match if
    any versions of their texts do, so duplicates are still detected after an edit.
    """
    unique_docs = deduplicate_by_key(docs, "doc_id", greatest="text")
    if earlier is None:
        clusters = cluster_near_duplicates(unique_docs, similarity)
    else:
        clusters = _cluster_with_earlier_texts(unique_docs, earlier, similarity)
    duplicate_ids = LookupTable(
        clusters.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    deduplicated = select_columns_like(
        duplicate_ids.join_to(unique_docs, ["doc_id"], "anti"), docs
    )
    return deduplicated.union(docs.where(F.isnull("doc_id")))


def _cluster_with_earlier_texts(
    docs: DataFrame, earlier: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(doc_id, component_id)`` for documents that have a match or an earlier text.

    Earlier texts are joined under surrogate ids, and their edges are mapped back to the real ids.
    """
    doc_id = F.col("doc_id").cast("long")
    surrogate_id = doc_id.bitwiseXOR(_SURROGATE_ID_BIT)
    texts = docs.select(doc_id, "text").union(earlier.select(surrogate_id, "text"))
    join = _JaccardJoin(texts, similarity, _SURROGATE_ID_BIT)
    exact_matches = join.membership.where("doc_id != set_id").select("doc_id", "set_id")
    edges = join.stars().union(exact_matches)

    id_mapping = LookupTable(
        earlier.select(surrogate_id.alias("stand_in"), doc_id.alias("owner")).distinct()
    )
    for endpoint in edges.columns:
        joined = id_mapping.join_to(
            edges.withColumn("stand_in", F.col(endpoint)), ["stand_in"], "left"
        )
        edges = joined.withColumn(endpoint, F.coalesce("owner", endpoint)).select(
            "doc_id", "root"
        )
    star_edges = edges.select(
        F.explode(F.array("doc_id", "root")).alias("doc_id"), "root"
    )
    return _min_id_per_component(LookupTable(star_edges).rows).toDF(
        "doc_id", "component_id"
    )


class _JaccardJoin:
    """Shared state for clustering and pair search: the distinct candidate sets and their cells."""

    def __init__(
        self, docs: DataFrame, similarity: SimilarityConfig, surrogate_bit: int = 0
    ):
        self.similarity = similarity
        shingle_words = similarity.shingle_words
        percent = similarity.percent
        texts = deduplicate_by_key(
            docs.select("doc_id", "text"), "doc_id", greatest="text"
        ).select(F.col("doc_id").cast("long"), as_bytes("text").alias("text"))
        stats = compute_shingle_stats(texts, shingle_words)
        self.membership = _set_membership(stats.sets)
        distinct_sets = self.membership.where("doc_id = set_id AND n_shingles > 0")
        set_sizes = distinct_sets.withColumnRenamed("n_shingles", "size")
        prefix_rows = shared_prefixes(
            texts, stats, set_sizes, shingle_words, percent, surrogate_bit
        )
        prefixes = LookupTable(prefix_rows, F.size("prefix"), frees_shuffles=True).rows
        members = LookupTable(_cell_members(prefixes, percent))
        self.members = members.rows

        shingles = map_bytes(
            "text", lambda rows: pack(*hash_shingles(rows, shingle_words)), "binary"
        )
        candidates = members.join_to(texts, ["doc_id"], "semi")
        sets = candidates.select("doc_id", shingles.alias("shingles")).join(
            prefixes, "doc_id"
        )
        self.sets = LookupTable(sets, F.col("size")).rows

    def stars(self) -> DataFrame:
        """Return ``(doc_id, root)`` edges: far fewer than the matches, with the same components."""
        percent = self.similarity.percent

        def assign_roots(rows: pa.Table) -> pa.Table:
            sort_keys = ("off_centre", "lonely", "doc_id")
            rows = rows.sort_by([(name, "ascending") for name in sort_keys])
            roots = rows["doc_id"].take(Tile(rows, percent).classes())
            return rows.select(["cell", "doc_id", "size"]).append_column("root", roots)

        def cluster_tiles(tiles: DataFrame) -> DataFrame:
            schema = "cell long, doc_id long, size long, root long"
            return LookupTable(
                self._grouped(tiles).applyInArrow(assign_roots, schema)
            ).rows

        # A cell's id is the id of its centre, which is replicated to every block of the cell.
        num_blocks = self._block_count(F.lit(True)).alias("blocks")
        large_cells = LookupTable(
            self.members.groupBy("cell").agg(num_blocks).where("blocks > 1")
        )
        block_ids = F.when(
            F.expr("doc_id = cell"), F.sequence(F.lit(0), F.col("blocks") - 1)
        )
        block_ids = block_ids.otherwise(F.array(F.pmod(F.xxhash64("doc_id"), "blocks")))
        members = large_cells.join_to(self.members, ["cell"], "left").fillna(
            1, "blocks"
        )
        edges = cluster_tiles(
            members.select("cell", F.explode(block_ids).alias("tile"), "doc_id")
        )

        if large_cells.count:
            non_centres = large_cells.join_to(
                edges.where("doc_id != cell"), ["cell"], "semi"
            )
            flagged = non_centres.withColumn("is_open", F.expr("root != cell"))
            edges = edges.union(cluster_tiles(self._tiles_of_open_members(flagged)))
        return edges.select("doc_id", "root")

    def all_links(self) -> DataFrame:
        """Return each matching pair exactly once."""
        percent = self.similarity.percent
        columns = ["a", "b", "overlap", "union"]

        def find_tile_pairs(rows: pa.Table) -> pa.Table:
            return pa.table(list(Tile(rows, percent).links().T), columns)

        tiles = self._tiles_of_open_members(
            self.members.withColumn("is_open", F.lit(True))
        )
        schema = ", ".join(f"`{name}` long" for name in columns)
        return self._grouped(tiles).applyInArrow(find_tile_pairs, schema).distinct()

    def _grouped(self, tiles: DataFrame):
        rows = tiles.join(self.sets, "doc_id").withColumn(
            "off_centre", F.expr("doc_id != cell")
        )
        return rows.groupBy("cell", "tile")

    def _block_count(self, condition: Column) -> Column:
        num_shingles = F.sum(F.when(condition, F.col("size")).otherwise(0))
        by_shingles = F.ceil(num_shingles / self.similarity.block_shingles)
        by_documents = F.ceil(F.count_if(condition) / self.similarity.block_documents)
        return F.least(F.greatest(by_shingles, by_documents), F.count_if(condition))

    def _tiles_of_open_members(self, members: DataFrame) -> DataFrame:
        """Pair each block of a cell's unresolved members with itself and with every later block.

        Unresolved (open) blocks are numbered first, so two resolved blocks are never paired.
        """
        is_open = F.col("is_open")
        open_blocks = F.col("open_blocks")
        block_counts = members.groupBy("cell").agg(
            self._block_count(is_open).alias("open_blocks"),
            self._block_count(~is_open).alias("settled_blocks"),
        )
        id_hash = F.xxhash64("doc_id")
        resolved_block = open_blocks + F.pmod(id_hash, "settled_blocks")
        block = F.when(is_open, F.pmod(id_hash, open_blocks)).otherwise(resolved_block)
        num_tiles = F.when(is_open, open_blocks + F.col("settled_blocks")).otherwise(
            open_blocks
        )
        return (
            LookupTable(block_counts.where(open_blocks > 0))
            .join_to(members, ["cell"])
            .withColumn("met", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
            .select("cell", F.sort_array(F.array(block, "met")).alias("tile"), "doc_id")
        )


def _set_membership(sets: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_shingles, set_id)``. Empty sets aren't treated as duplicates."""
    duplicate_sets = (
        sets.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    return (
        LookupTable(duplicate_sets)
        .join_to(sets, ["digest"], "left")
        .withColumn("set_id", F.coalesce("first", "doc_id"))
        .select("doc_id", F.col("size").alias("n_shingles"), "set_id")
    )


def _cell_members(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return ``(cell, doc_id, size)`` such that every candidate pair shares a cell."""
    group_key = F.xxhash64("size", "prefix").alias("group")
    groups = prefixes.groupBy("size", "lonely", "prefix").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("documents")
    )
    # Prefer centres with the fewest unshared shingles, and then with the most frequent shingles.
    centre_rank = F.struct("lonely", -F.col("prefix")[0], "first").alias("oddness")
    tokens = F.posexplode("prefix").alias("place", "token")
    postings = groups.select("*", group_key, centre_rank).select("*", tokens)
    # Positional filter: a matching pair's first common shingle meets this bound in the smaller set.
    remaining = F.col("size") - F.col("lonely") - F.col("place")
    in_index_prefix = (100 + percent) * remaining >= 2 * percent * F.col("size")
    token_cells = (
        postings.groupBy("token")
        .agg(
            F.min(F.when(in_index_prefix, F.col("oddness")))["first"].alias("cell"),
            F.sum("documents").alias("documents"),
        )
        .where("documents > 1 AND cell IS NOT NULL")
        .select("token", "cell")
    )
    cells = LookupTable(token_cells).join_to(
        postings.select("token", "group"), ["token"]
    )
    group_cells = LookupTable(cells.select("group", "cell").distinct())
    members = group_cells.join_to(
        prefixes.select(group_key, "doc_id", "size"), ["group"]
    )
    return members.select("cell", "doc_id", "size")


def _min_id_per_component(star_edges: DataFrame) -> DataFrame:
    """Return ``(set_id, least)``, mapping each set to the minimum id in its connected component.

    The input is ``(doc_id, root)`` edges, which must include a self-loop for each root. Each set is
    first assigned to its minimum root, so only the few overlapping stars are left for the general
    connected components algorithm.
    """
    min_roots = LookupTable(
        star_edges.groupBy("doc_id").agg(F.min("root").alias("home"))
    )
    root_edges = min_roots.join_to(star_edges, ["doc_id"]).selectExpr(
        "root AS a", "home AS b"
    )
    root_components = LookupTable(
        connected_components(root_edges).toDF("home", "merged")
    )
    assignments = root_components.join_to(min_roots.rows, ["home"], "left").select(
        F.col("doc_id").alias("set_id"), F.coalesce("merged", "home").alias("component")
    )
    min_ids = LookupTable(
        assignments.groupBy("component").agg(F.min("set_id").alias("least"))
    )
    return min_ids.join_to(assignments, ["component"]).select("set_id", "least")
