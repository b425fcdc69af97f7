from grainhouse.plans.graph import model
from grainhouse.plans.graph.increments import infer_vertices
from grainhouse.plans.graph.model import EDGES, VERTICES
from tests.volume import shuffled


def test_infers_placeholder_vertices_from_distinct_endpoints_without_shuffling_edges(
    spark, warehouse
):
    box_scores = spark.range(0, 160_000, numPartitions=2).selectExpr(
        "xxhash64(id % 400) AS game_id",
        "xxhash64(id div 400) AS player_id",
        "1 AS team_id",
        "2 AS pts",
        "'' AS player_name",
        "'' AS start_position",
        "'' AS team_abbreviation",
    )
    warehouse.overwrite(EDGES, model.plays_in_edges(box_scores), step="edges")
    warehouse.overwrite(VERTICES, model.player_vertices(box_scores), step="players")
    with shuffled(spark) as shuffle_metrics:
        infer_vertices(warehouse, step="infer")
    assert warehouse.read(VERTICES, ["game"]).count() == 400
    assert shuffle_metrics.bytes < 160_000
