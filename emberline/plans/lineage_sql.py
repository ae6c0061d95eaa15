"""DuckDB reference queries for the lineage jobs."""

_DISTANCES = """
WITH RECURSIVE named AS (
    SELECT source_object.name AS source, target_object.name AS target, target_object.domain AS domain
    FROM lineage_edges WHERE source IS NOT NULL AND target IS NOT NULL
), edges AS (SELECT DISTINCT source, target FROM named),
reached(model, node, hops) USING KEY (model, node) AS (
    SELECT DISTINCT target, target, 0 FROM named WHERE domain = 'MODEL'
    UNION ALL
    SELECT DISTINCT r.model, source, r.hops + 1 FROM reached r JOIN edges ON target = r.node
    ANTI JOIN recurring.reached known ON known.model = r.model AND known.node = source
)
"""

LINEAGE_FULL_ANCESTRY = f"""
{_DISTANCES} SELECT model AS model_name, node AS ancestor_name, hops AS distance FROM reached WHERE hops > 0
"""

LINEAGE_UPSTREAM_TRACE = f"""
{_DISTANCES}
SELECT model AS model_name, source AS source_name, target AS target_name, hops + 1 AS distance,
       string_split(source, '.')[3] AS source_label, string_split(target, '.')[3] AS target_label
FROM reached JOIN edges ON target = node WHERE hops < 3
"""

LINEAGE_DOWNSTREAM_IMPACT = """
WITH RECURSIVE named AS (
    SELECT source_object.name AS source, target_object.name AS target,
           source_object.domain AS source_domain, target_object.domain AS target_domain
    FROM lineage_edges WHERE source IS NOT NULL AND target IS NOT NULL
), reached(origin, node, hops) USING KEY (origin, node) AS (
    SELECT DISTINCT source, source, 0 FROM named
    WHERE source_domain = 'TABLE' AND source NOT IN (SELECT target FROM named WHERE source <> target)
    UNION ALL
    SELECT DISTINCT r.origin, target, r.hops + 1 FROM reached r JOIN named ON source = r.node
    ANTI JOIN recurring.reached known ON known.origin = r.origin AND known.node = target
)
SELECT origin AS table_name, node AS affected_name, hops AS distance,
       node IN (SELECT target FROM named WHERE target_domain = 'MODEL') AS is_model
FROM reached WHERE hops > 0
"""
