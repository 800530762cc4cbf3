"""Triangle counting, used to distinguish real social groups from a dialler's call list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    size,
    struct,
    try_divide,
    zeroifnull,
)

from dialgraph.operators.graph import compute_degrees, symmetrise
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.schemas import OWNER


def count_triangles(pairs: DataFrame) -> DataFrame:
    """Compute each vertex's degree, exact triangle count and local clustering coefficient.

    Each edge is oriented towards its higher-degree endpoint (Suri and Vassilvitskii, "Counting
    triangles and the curse of the last reducer", 2011). With m edges, this bounds out-degree by
    sqrt(2m) and leaves hubs with almost no outgoing edges. Each triangle is found once, by
    intersecting the adjacency lists of its two lower-ranked vertices.
    """
    pairs = pairs.select("src", "dst")
    degrees = compute_degrees(symmetrise(pairs))
    with_degrees = skew_safe_join(
        pairs, degrees.toDF("src", "src_degree"), "src", "inner"
    )
    with_degrees = skew_safe_join(
        with_degrees, degrees.toDF("dst", "dst_degree"), "dst", "inner"
    )
    endpoints = [
        struct(col(f"{endpoint}_degree").alias("degree"), col(endpoint).alias(OWNER))
        for endpoint in ("src", "dst")
    ]
    adjacency = with_degrees.groupBy(least(*endpoints)[OWNER].alias("low")).agg(
        collect_list(greatest(*endpoints)[OWNER]).alias("above_low")
    )
    edges = adjacency.filter(size("above_low") > 1).withColumn(
        "middle", explode("above_low")
    )
    triangles = skew_safe_join(
        edges, adjacency.toDF("middle", "above_middle"), "middle", "inner"
    ).select(
        "low",
        "middle",
        explode(array_intersect("above_low", "above_middle")).alias("high"),
    )
    triangle_counts = (
        triangles.select(explode(array("low", "middle", "high")).alias(OWNER))
        .groupBy(OWNER)
        .agg(count("*").alias("triangle_cnt"))
    )
    max_triangles = col("degree") * (col("degree") - 1.0) / 2
    return (
        degrees.join(triangle_counts, OWNER, "left")
        .fillna(0, "triangle_cnt")
        .withColumn("clustering", zeroifnull(try_divide("triangle_cnt", max_triangles)))
    )
