"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, lit, min_by, xxhash64

from grainhouse.operators.graph.links import join_endpoint_values, canonicalize_labels
from grainhouse.operators.skew import join_summary
from grainhouse.sources.scratch import materialize, materialize_measured

log = logging.getLogger(__name__)

# Reusing a hash ordering keeps a large contracted vertex ranked first, so all its neighbours merge into it at once.
_PASSES_PER_ORDER = 4


def connected_components(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with its component's smallest member (``part``) and ``size``.

    Each group is first reduced to a star graph centred on one of its members. Every vertex is then
    contracted into the vertex with the lowest hash in its neighbourhood. Each new hash ordering shrinks the
    graph by a constant fraction, so even a long path needs only a logarithmic number of iterations.
    """
    centres = memberships.groupBy("group").agg(
        _min_vertex_by_hash("member", seed=0).alias("centre")
    )
    star_links = (
        join_summary(memberships, centres, ["group"])
        .selectExpr("member AS a", "centre AS b")
        .distinct()
    )

    links = materialize(star_links)
    label_mappings = []
    remaining_links = True
    while remaining_links:
        neighbourhoods = links.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (member, neighbour)"
        )
        label = _min_vertex_by_hash(
            "neighbour", seed=len(label_mappings) // _PASSES_PER_ORDER
        )
        label_mappings.append(
            materialize(neighbourhoods.groupBy("member").agg(label.alias("label")))
        )
        contracted = (
            join_endpoint_values(links, label_mappings[-1], "label")
            .filter("a_label <> b_label")
            .selectExpr(
                "greatest(a_label, b_label) AS a", "least(a_label, b_label) AS b"
            )
        )
        links, metrics = materialize_measured(contracted.distinct(), links=count("*"))
        remaining_links = metrics["links"]
        log.debug("Pass %d leaves %d links", len(label_mappings), remaining_links)

    # Compose the label mappings in reverse order to keep every join except the last one small.
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        final_labels = labels.toDF("label", "final_label")
        labels = mapping.join(final_labels, "label", "left").select(
            "member", coalesce("final_label", "label").alias("label")
        )
    return canonicalize_labels(materialize(labels))


def _min_vertex_by_hash(vertex_col: str, seed: int) -> Column:
    return min_by(vertex_col, xxhash64(lit(seed), vertex_col))
