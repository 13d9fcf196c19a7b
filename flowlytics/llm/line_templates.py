"""Remove boilerplate lines, including variants that differ in a name, date or number.

See ``template_tree`` for how lines are generalised into templates. Each distinct normalised line
(``wording``) is shuffled once, packed at four bytes per token, to the task that runs template
voting for its leaf. Leaves too large for one task are split into blocks, with votes and proposals
aggregated across blocks between stages. All other shuffles carry only a few hashes per line.
"""

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowlytics.llm.arrays import as_bytes, map_bytes, iter_slices
from flowlytics.llm.frames import LookupTable, deduplicate_by_key, unique_column_name
from flowlytics.llm.template_tree import (
    MIN_VOTES,
    TEMPLATE_COLUMNS,
    TemplateVoting,
    TemplateTree,
)
from flowlytics.operators.skew import join_lookup
from flowlytics.storage import materialize

DEFAULT_TREE = TemplateTree()

_ROUTES_TYPE = "array<struct<leaf:long,wording:long,verbatim:long,n_tokens:long>>"
_PROPOSALS_SCHEMA = "wording long, template long, anchor long, constants binary"
_ASSIGNMENTS_SCHEMA = "wording long, template long"


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = DEFAULT_TREE
) -> DataFrame:
    """Return the lines that match a recurring template, once per distinct text.

    Each row contains ``text_hash`` (the text's ``xxhash64``), the zero-based ``line`` number, the
    ``template`` hash, the number of texts containing that template (``n_texts``), and whether this
    text has the lowest ``doc_id`` among them (``is_first``). If a line matches several templates,
    the one found in the most texts is returned.
    """
    routes = map_bytes("text", tree.route, _ROUTES_TYPE)
    texts = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), routes.alias("lines")
    )
    lines = (
        materialize(texts)
        .select("doc_id", "text_hash", F.posexplode("lines").alias("line", "route"))
        .select("doc_id", "text_hash", "line", "route.*")
        .where(F.col("n_tokens") > 0)
    )

    def select_candidates(
        df: DataFrame, template_col: str, min_texts: int
    ) -> DataFrame:
        candidate_cols = F.col(template_col).alias("template"), F.lit(min_texts).alias(
            "min_texts"
        )
        return df.select("doc_id", "text_hash", "line", *candidate_cols)

    is_passage = F.col("n_tokens") > tree.passage_tokens
    matched_lines = LookupTable(_mine_templates(docs, lines, tree).distinct()).join_to(
        lines, ["wording"]
    )
    # Passages without digits are unchanged by normalisation, so avoid counting them twice.
    normalised_lines = lines.where(
        ~is_passage | (F.col("wording") != F.col("verbatim"))
    )
    candidates = (
        select_candidates(matched_lines, "template", tree.min_documents)
        .union(select_candidates(normalised_lines, "wording", tree.min_documents))
        .union(
            select_candidates(
                lines.where(is_passage), "verbatim", min(tree.min_documents, 2)
            )
        )
    )
    return (
        _filter_recurring(candidates)
        .groupBy("text_hash", "line")
        .agg(F.max(F.struct("n_texts", "is_first", "template")).alias("widest"))
        .select(
            "text_hash", "line", "widest.template", "widest.n_texts", "widest.is_first"
        )
    )


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTree = DEFAULT_TREE,
    keep_first: bool = False,
    report_as: str | None = None,
) -> DataFrame:
    """Remove lines with a recurring template from ``text``, preserving all rows and other columns.

    With ``keep_first``, each template's lines are retained in the document with the lowest id, so
    no content is removed from the corpus entirely. ``report_as`` names an optional output column
    for the dropped line numbers.

    Lines are split on line feeds. Blank lines are never dropped, null text stays null, and a text
    with all lines removed becomes empty. Exact duplicates count as one document and are treated
    identically regardless of id; removing them is left to document deduplication. Empty input
    returns an empty DataFrame.
    """
    join_key = unique_column_name(docs, "text_hash")
    dropped_col = unique_column_name(docs, "_lines")
    lines = find_recurring_lines(docs, tree)
    if keep_first:
        lines = lines.where(~F.col("is_first"))
    line_numbers = F.sort_array(F.collect_list("line")).alias(dropped_col)
    lookup = LookupTable(
        lines.groupBy(F.col("text_hash").alias(join_key)).agg(line_numbers),
        F.size(dropped_col),
    )
    joined = lookup.join_to(
        docs.withColumn(join_key, F.xxhash64("text")), [join_key], "left"
    )

    def rebuild_text(all_lines):
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), dropped_col
        )
        return F.array_join(
            F.transform(kept_indices, lambda index: all_lines[index]), "\n"
        )

    # Bind the split text to a lambda argument so it is evaluated once, not once per retained line.
    cleaned_text = F.transform(F.array(F.split("text", "\n")), rebuild_text)[0]
    updates = {
        "text": F.when(F.col(dropped_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        )
    }
    if report_as:
        updates[report_as] = F.coalesce(dropped_col, F.array().cast("array<int>"))
    return joined.withColumns(updates).drop(join_key, dropped_col)


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return ``(doc_id, text)`` for the ``originals`` that appear in ``docs`` with lines removed.

    Lines are compared by hash only. A matching id alone is not sufficient.
    """
    current_docs, original_docs = (
        deduplicate_by_key(df.select("doc_id", "text"), "doc_id", greatest="text")
        for df in (docs, originals)
    )
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    shortened = (
        current_docs.select("doc_id", line_hashes.alias("kept"))
        .join(original_docs.select("doc_id", line_hashes.alias("had")), "doc_id")
        .where(
            (F.size("kept") < F.size("had"))
            & (F.size(F.array_except("kept", "had")) == 0)
        )
    )
    return LookupTable(shortened.select("doc_id")).join_to(
        original_docs, ["doc_id"], "semi"
    )


def _filter_recurring(candidates: DataFrame) -> DataFrame:
    """Keep the lines whose ``template`` occurs in at least ``min_texts`` distinct texts."""
    first_text_hash = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash"))[
        "text_hash"
    ]
    templates = LookupTable(
        candidates.groupBy("template", "min_texts", "text_hash")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("template", "min_texts")
        .agg(F.count("*").alias("n_texts"), first_text_hash.alias("first_text"))
        .where(F.col("n_texts") >= F.col("min_texts"))
        .drop("min_texts")
    )
    is_first = (F.col("text_hash") == F.col("first_text")).alias("is_first")
    recurring = templates.join_to(candidates, ["template"])
    return recurring.select("text_hash", "line", "template", "n_texts", is_first)


def _mine_templates(docs: DataFrame, lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return ``(wording, template)`` for templates with variables, at most two per ``wording``."""

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            tree.voters(batch["text"][rows])
            for batch in batches
            for rows in iter_slices(batch["text"])
        )

    def assign_templates(bucket: pa.Table) -> pa.Table:
        voting = TemplateVoting(bucket, has_whole_leaves=True)
        proposals = voting.proposals(voting.votes(), tree)
        proposal_counts = proposals.group_by(
            TEMPLATE_COLUMNS, use_threads=False
        ).aggregate([([], "count_all")])
        proposal_counts = proposal_counts.rename_columns({"count_all": "proposers"})
        templates = proposal_counts.filter(pc.field("proposers") >= MIN_VOTES)
        accepted = proposals.filter(
            pc.is_in(proposals["template"], templates["template"])
        )
        return pa.concat_tables(
            [voting.holders(templates), accepted.select(["wording", "template"])]
        )

    [total_tokens] = lines.agg(F.sum("n_tokens")).first()
    num_buckets = ceil((total_tokens or 1) / tree.block_tokens)
    num_blocks = F.ceil(F.sum("n_tokens") / tree.block_tokens).alias("blocks")
    large_leaves = LookupTable(
        lines.groupBy("leaf").agg(num_blocks).where("blocks > 1")
    )
    texts = docs.select(as_bytes("text").alias("text"))
    parsed_lines = texts.mapInArrow(
        parse_batches, "leaf long, wording long, tokens binary"
    )

    small_leaf_lines = large_leaves.join_to(parsed_lines, ["leaf"], "anti").withColumn(
        "bucket", F.pmod("leaf", num_buckets)
    )
    assignments = small_leaf_lines.groupBy("bucket").applyInArrow(
        assign_templates, _ASSIGNMENTS_SCHEMA
    )
    if not large_leaves.count:
        return assignments
    block_key = F.xxhash64("leaf", F.pmod("wording", "blocks")).alias("block")
    large_leaf_lines = (
        large_leaves.join_to(parsed_lines, ["leaf"])
        .select(block_key, *parsed_lines.columns)
        .distinct()
    )
    return assignments.union(
        _mine_templates_in_blocks(materialize(large_leaf_lines), tree)
    )


def _mine_templates_in_blocks(parsed_lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Mine templates for leaves of any size. Each block receives totals only for its own fields."""

    def count_votes(key: tuple, block: pa.Table) -> pa.Table:
        votes = TemplateVoting(block).votes()
        return votes.append_column("block", pa.repeat(key[0], len(votes)))

    def propose_templates(block: pa.Table, vote_totals: pa.Table) -> pa.Table:
        return TemplateVoting(block).proposals(vote_totals, tree)

    def match_templates(block: pa.Table, templates: pa.Table) -> pa.Table:
        return TemplateVoting(block).holders(templates)

    blocks = parsed_lines.groupBy("block")
    block_votes = materialize(
        blocks.applyInArrow(count_votes, "field long, votes long, block long")
    )
    vote_totals = block_votes.groupBy("field").agg(F.sum("votes").alias("votes"))
    frequent_fields = vote_totals.where(F.col("votes") >= MIN_VOTES)
    block_fields = materialize(
        join_lookup(block_votes.drop("votes"), frequent_fields, ["field"], "inner")
    )
    block_proposals = blocks.cogroup(block_fields.groupBy("block")).applyInArrow(
        propose_templates, _PROPOSALS_SCHEMA
    )
    proposals = materialize(block_proposals)
    proposal_counts = proposals.groupBy(*TEMPLATE_COLUMNS).agg(
        F.count("*").alias("proposers")
    )
    templates = proposal_counts.where(F.col("proposers") >= MIN_VOTES)
    accepted = join_lookup(
        proposals, templates.select("template"), ["template"], "semi"
    )
    anchors = block_fields.select("block", F.col("field").alias("anchor"))
    block_templates = join_lookup(anchors, templates, ["anchor"], "inner")
    assignments = blocks.cogroup(block_templates.groupBy("block")).applyInArrow(
        match_templates, _ASSIGNMENTS_SCHEMA
    )
    return assignments.union(accepted.select(*assignments.columns))
