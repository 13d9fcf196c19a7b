"""Extract node content and graph structure from flow definitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlytics.functions.arrays import evaluate_once
from flowlytics.functions.json_values import allow_duplicate_keys, localized_text
from flowlytics.operators.versions import first_per_key
from flowlytics.programme import LANGUAGE


def get_defined_flows(responses: DataFrame) -> DataFrame:
    """Return the distinct ``flow_uuid`` values of the flows that have a definition."""
    return _explode_definitions(responses).select("flow_uuid").distinct()


def get_latest_definitions(responses: DataFrame) -> DataFrame:
    """Return the most recently fetched definition of each flow."""
    definitions = _explode_definitions(responses)
    return first_per_key(
        definitions, ["flow_uuid"], F.desc("fetch_no"), F.desc("position")
    )


def get_action_nodes(responses: DataFrame, language: str = LANGUAGE) -> DataFrame:
    """Return one row per flow and action node, with its first action's ``type`` and ``text``."""
    allow_duplicate_keys(responses.sparkSession)
    action_sets = get_latest_definitions(responses).select(
        "flow_uuid", F.posexplode("action_sets").alias("position", "action_set")
    )
    nodes = action_sets.withColumn("node", F.col("action_set.uuid")).dropna(
        subset="node"
    )
    action = F.get("action_set.actions", 0)
    return first_per_key(nodes, ["flow_uuid", "node"], "position").select(
        "flow_uuid",
        "node",
        action["type"].alias("type"),
        localized_text(action["msg"], language).alias("text"),
    )


def compute_node_depths(responses: DataFrame) -> DataFrame:
    """Return each flow node's shortest-path ``depth`` from the entry, or null if unreachable.

    Each definition is a single row, so the breadth-first search runs within that row and all flows
    are searched in one pass, regardless of depth.
    """
    actions = F.transform(
        "action_sets", lambda s: _adjacency_entry(s["uuid"], F.array(s["destination"]))
    )
    rules = F.transform(
        "rule_sets", lambda s: _adjacency_entry(s["uuid"], s["rules"]["destination"])
    )
    adjacency = F.filter(
        _flatten_non_null(F.array(actions, rules)),
        lambda node: node["node"].isNotNull(),
    )
    flow_levels = (
        get_latest_definitions(responses)
        .select("flow_uuid", "entry", adjacency.alias("exits"))
        .withColumn("nodes", F.array_distinct("exits.node"))
        .withColumn(
            "levels", _bfs_levels(F.col("entry"), F.col("nodes"), F.col("exits"))
        )
    )
    unreachable = F.array_except("nodes", F.flatten("levels"))
    return flow_levels.select(
        "flow_uuid",
        F.posexplode(F.array_prepend("levels", unreachable)).alias("at", "level"),
    ).select(
        "flow_uuid",
        F.explode("level").alias("node"),
        F.when(F.col("at") > 0, F.col("at") - 1).alias("depth"),
    )


def _explode_definitions(responses: DataFrame) -> DataFrame:
    """Return one row per definition. A response may hold several, and omit the requested flow."""
    flows = responses.select(
        "fetch_no", F.posexplode("flows").alias("position", "flow")
    )
    definitions = flows.select(
        F.col("flow.metadata.uuid").alias("flow_uuid"), "*", "flow.*"
    )
    return definitions.drop("flow").dropna(subset="flow_uuid")


def _adjacency_entry(node: Column, targets: Column) -> Column:
    return F.struct(node.alias("node"), targets.alias("targets"))


def _flatten_non_null(arrays: Column) -> Column:
    return F.flatten(F.array_compact(arrays))


def _bfs_levels(entry: Column, nodes: Column, adjacency: Column) -> Column:
    """Return the reachable nodes as an array of arrays, indexed by depth."""

    def bfs_step(levels: Column, _: Column) -> Column:
        def expand_frontier(frontier: Column) -> Column:
            outgoing = F.filter(
                adjacency, lambda node: F.array_contains(frontier, node["node"])
            )
            targets = F.array_intersect(_flatten_non_null(outgoing["targets"]), nodes)
            extended_levels = F.array_append(
                levels, F.array_except(targets, F.flatten(levels))
            )
            return F.when(F.size(frontier) > 0, extended_levels).otherwise(levels)

        return evaluate_once(F.element_at(levels, -1), expand_frontier)

    return F.aggregate(
        nodes, F.array(F.array_intersect(nodes, F.array(entry))), bfs_step
    )
