"""Schema and structure audits of raw dumps, covering all JSON objects with or without an owner."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    flatten,
    format_string,
    lit,
    map_entries,
    map_keys,
    md5,
    posexplode,
    raise_error,
    schema_of_variant,
    schema_of_variant_agg,
    split,
    struct,
    transform,
    try_element_at,
    try_variant_get,
    when,
)

from dialgraph.functions.strict_json import (
    is_too_deep,
    nesting_depth,
    parse_object_as_variant,
)
from dialgraph.operators.dumps import with_parsed_json

_SCALAR_TYPES = "map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')"


def audit_channels(lines: DataFrame) -> DataFrame:
    """Count objects per channel; ``key_missing`` flags those where a channel key is absent."""
    # VARIANT distinguishes a null value from a missing key.
    attr = col("channel_attr")
    code = col("channel_code")
    return (
        _parse_objects(lines, "channel_attr VARIANT, channel_code VARIANT")
        .groupBy(
            attr.cast("string").alias("channel_attr"),
            code.cast("string").alias("channel_code"),
            (attr.isNull() | code.isNull()).alias("key_missing"),
        )
        .agg(count("*").alias("dump_cnt"))
    )


def audit_structure(lines: DataFrame) -> DataFrame:
    """Count objects per fingerprint: the MD5 of their section names in source order.

    The fingerprint is null if ``task_data`` is not an object.
    """
    return (
        _parse_objects(lines, "task_data MAP<STRING, STRING>")
        .groupBy(md5(array_join(map_keys("task_data"), "")).alias("fingerprint"))
        .agg(count("*").alias("dump_cnt"), F.min("line_id").alias("first_line_id"))
    )


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return each file's object count and the merged schema that Spark infers from its objects.

    Mixed-type fields appear as VARIANT. Compare files to detect schema drift in a carrier's data.
    """
    objects = lines.select(
        "file_name", explode(array(parse_object_as_variant(col("line"))))
    )
    return objects.groupBy("file_name").agg(
        count("col").alias("object_cnt"),
        schema_of_variant_agg("col").alias("inferred_schema"),
    )


def discover_schema(lines: DataFrame) -> DataFrame:
    """Count values, and the lines containing them, per field path and JSON type at any depth.

    Each line is fully traversed breadth-first within its own row, so only counts are shuffled.
    An object that is too large or too deeply nested for the parser fails the job.
    """
    line = col("line")
    error_message = format_string("line %s nests too deeply to be parsed", "line_id")
    root = coalesce(
        parse_object_as_variant(line),
        when(is_too_deep(line), raise_error(error_message)),
    )
    objects = lines.select("line", explode(array(root)).alias("root")).filter(
        "root IS NOT NULL"
    )

    def collect_paths(state: Column) -> Column:
        return concat(state["found"], transform(state["level"], _typed_path))

    def expand_level(state: Column) -> Column:
        children = flatten(transform(state["level"], _get_child_nodes))
        return struct(children.alias("level"), collect_paths(state).alias("found"))

    top_level_nodes = _get_child_nodes(
        _make_variant_node(lit(None).cast("string"), col("root"))
    )
    initial_state = struct(
        top_level_nodes.alias("level"), array().cast("ARRAY<STRING>").alias("found")
    )
    # Spark copies the whole state after every merge step, so only intermediate levels use one.
    # The last level, usually the widest, is expanded in the finish function.
    typed_paths = aggregate(
        array_repeat(lit(0), nesting_depth(line) - 2),
        initial_state,
        lambda state, _: expand_level(state),
        lambda state: collect_paths(expand_level(state)),
    )
    paths_per_line = objects.select(explode(array(typed_paths)).alias("found"))
    return (
        paths_per_line.select(posexplode(array("found", array_distinct("found"))))
        .select((col("pos") == 1).alias("once_per_line"), explode("col").alias("field"))
        .groupBy("field")
        .agg(
            split("field", " ", 2)[1].alias("field_path"),
            split("field", " ", 2)[0].alias("json_type"),
            count_if(~col("once_per_line")).alias("value_cnt"),
            count_if("once_per_line").alias("line_cnt"),
        )
        .drop("field")
    )


def _make_variant_node(path: Column, value: Column) -> Column:
    """Wrap a VARIANT in a struct with its path and any object members or array elements."""
    return struct(
        path.alias("path"),
        value.alias("value"),
        try_variant_get(value, "$", "MAP<STRING, VARIANT>").alias("members"),
        try_variant_get(value, "$", "ARRAY<VARIANT>").alias("elements"),
    )


def _get_child_nodes(node: Column) -> Column:
    def make_member_node(entry: Column) -> Column:
        return _make_variant_node(
            concat_ws(".", node["path"], entry["key"]), entry["value"]
        )

    def make_element_node(value: Column) -> Column:
        return _make_variant_node(concat(node["path"], lit("[]")), value)

    members = transform(map_entries(node["members"]), make_member_node)
    return coalesce(members, transform(node["elements"], make_element_node), array())


def _typed_path(node: Column) -> Column:
    """Format a node as its JSON type and path, separated by a space."""
    scalar_type = try_element_at(expr(_SCALAR_TYPES), schema_of_variant(node["value"]))
    json_type = (
        when(node["members"].isNotNull(), "object")
        .when(node["elements"].isNotNull(), "array")
        .otherwise(coalesce(scalar_type, lit("number")))
    )
    return concat_ws(" ", json_type, node["path"])


def _parse_objects(lines: DataFrame, schema_ddl: str) -> DataFrame:
    return (
        with_parsed_json(lines, schema_ddl)
        .filter(col("dump").isNotNull())
        .select("line_id", "dump.*")
    )
