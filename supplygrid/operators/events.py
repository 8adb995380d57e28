"""Parse raw messages and normalize ride events.

Each message body is parsed once, with one declared schema covering the three
families.  Scalars are read as text and cast afterwards, because the feeds send
numbers both as JSON numbers and as text; leaves whose JSON kind matters are kept
as ``variant``.  Invalid JSON and non-object bodies parse to nulls, so they fail the
type check and the job continues.

``normalize`` turns every message into one row of typed event fields:

* ``json_state``: whether the body is one JSON object, another JSON value or no
  valid JSON at all;
* ``accepted``: the body is an object whose ``type`` equals its feed's type exactly;
* ``event_s``: event time in local seconds (driver text taken as written, only in
  padded form; passenger epoch ns and trip epoch ms floored to seconds and moved to
  the service clock);
* ``bucket_s``: event time floored to the window from local midnight;
* ``vehicle_model``: the model code as text, null if missing or null;
* ``lat``/``lng``/``cell``: finite coordinates and their S2 cell (signed bits);
* ``is_free`` for drivers, ``n_drivers`` for passengers;
* ``driver_id``, and ``rider_id`` for passengers and trips, as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsonvalues as J
from ..functions import s2
from ..functions import timebuckets as tb
from ..settings import DEFAULT_SETTINGS, JobSettings

_NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"

_POINT = "struct<lat: string, lng: string>"

# The declared parse schema of a message body; only the fields the jobs read.
BODY_SCHEMA = (
    "array<struct<id: string, type: string, createdAt: variant, created_at: variant, "
    "body: struct<"
    "lastUpdatedAt: string, status: string, shiftIn: variant, "
    "vehicleModel: variant, vehicle_type: variant, availableDrivers: variant, "
    f"location: {_POINT}, passengerLocation: {_POINT}, "
    "pickup: variant, "
    "driver: struct<id: string>, passenger: struct<id: string>, passenger_id: string>>>"
)

_PARSE_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# White space that JSON allows around a value.
_JSON_SPACE = " \t\r\n"


def _enclosed() -> Column:
    """The body as the first of two elements of an array.

    Only a body that is exactly one value leaves exactly two elements: text after the
    value is an error or adds elements, and a bracket that closes the array early loses
    the second one.  A lone value would hide all of these.
    """
    return F.concat(F.lit("["), "value", F.lit(",{}]"))


def _parsed(messages: DataFrame) -> DataFrame:
    """Add ``m``, the parsed body, and ``__values``, all values of the enclosed body.

    The parse sits behind a generator so that filters on its fields cannot be pushed
    below it and repeat the parse.

    The generator only passes on what a projection has parsed.  Spark estimates the size of
    a table from the width of its rows, which grows in a projection but not in a generator:
    if the generator parsed, all later tables would look hundreds of times smaller than they
    are, and joins would broadcast them whole.
    """
    values = F.from_json(_enclosed(), BODY_SCHEMA, _PARSE_OPTIONS)
    df = messages.withColumn("__parsed", values).select(
        *messages.columns, F.inline(F.array(F.struct(F.col("__parsed").alias("__values")))))
    return df.withColumn("m", F.get("__values", 0))


def parse_messages(messages: DataFrame) -> DataFrame:
    """Add ``m``, the parsed body, and ``json_state``: ``object``, ``not_object`` or
    ``invalid_json``."""
    return _parsed(messages).withColumn("json_state", json_state()).drop("__values")


def json_state() -> Column:
    """``object``, ``not_object`` or ``invalid_json`` for a parsed message.

    A body that was read as exactly one object needs no second look.  Only the
    others go through the strict parser, which tells other JSON values from broken
    text.
    """
    values = F.size("__values")
    strict = F.size(F.try_variant_get(F.try_parse_json(_enclosed()), "$", "array<variant>"))
    state = (
        F.when((values == 2) & F.col("m").isNotNull(), F.lit("object"))
        .when((values >= 0) & (values != 2), F.lit("invalid_json"))
        .when(F.coalesce(strict, F.lit(0)) != 2, F.lit("invalid_json"))
        .when(F.substring(F.ltrim(F.col("value"), F.lit(_JSON_SPACE)), 1, 1) == "{", F.lit("object"))
        .otherwise(F.lit("not_object"))
    )
    return F.coalesce(state, F.lit("invalid_json"))


def _finite_double(text: Column) -> Column:
    x = text.try_cast("double")
    # The cast alone would also take a type suffix, as in 6.9d.
    return F.when(text.rlike(_NUMBER) & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def _by_family(feed: Column, driver: Column, passenger: Column, trip: Column) -> Column:
    return F.when(feed == "driver", driver).when(feed == "passenger", passenger).when(feed == "trip", trip)


def expected_type(feed: Column, settings: JobSettings = DEFAULT_SETTINGS) -> Column:
    expr = None
    for name, event_type in settings.event_types.items():
        expr = (F.when(feed == name, F.lit(event_type)) if expr is None
                else expr.when(feed == name, F.lit(event_type)))
    return expr


def normalize(messages: DataFrame, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Every message with its typed event fields (see module docstring).

    Keeps ``msg_id``, ``feed``, ``arrival_ts``, the raw ``value`` and the parsed
    ``m``.  The family's raw leaves are picked in one projection and typed in the
    next, so each typing rule refers to a leaf by name.  Unused columns are pruned
    by the optimizer, including the S2 steps and the parse fields nobody reads.
    """
    df = _parsed(messages)
    feed = F.col("feed")
    m = F.col("m")
    body = m["body"]
    pickup = body["pickup"]
    leaves = df.select(
        "msg_id", "feed", "arrival_ts", "value", "m",
        json_state().alias("json_state"),
        m["id"].alias("event_id"),
        _by_family(
            feed, body["location"]["lat"], body["passengerLocation"]["lat"],
            F.try_variant_get(pickup, "$.location[0].lat", "string"),
        ).alias("__lat"),
        _by_family(
            feed, body["location"]["lng"], body["passengerLocation"]["lng"],
            F.try_variant_get(pickup, "$.location[0].lng", "string"),
        ).alias("__lng"),
        F.when(feed == "trip", body["vehicle_type"]).otherwise(body["vehicleModel"]).alias("__model"),
        F.when(feed == "driver", body["driver"]["id"]).alias("driver_id"),
        F.when(feed == "passenger", body["passenger"]["id"]).alias("passenger_id"),
        _by_family(feed, F.lit(None), body["passenger"]["id"], body["passenger_id"]).alias("rider_id"),
    )
    offset = settings.utc_offset_seconds
    event_s = _by_family(
        feed,
        tb.driver_local_seconds(body["lastUpdatedAt"]),
        tb.epoch_units_to_local_seconds(m["createdAt"], 1_000_000_000, offset),
        tb.epoch_units_to_local_seconds(m["created_at"], 1_000, offset),
    )
    typed = leaves.select(
        "msg_id", "feed", "arrival_ts", "value", "m", "json_state", "event_id", "driver_id", "passenger_id", "rider_id",
        F.coalesce((F.col("json_state") == "object") & (m["type"] == expected_type(feed, settings)),
                   F.lit(False)).alias("accepted"),
        event_s.alias("event_s"),
        J.scalar_text(F.col("__model")).alias("vehicle_model"),
        _finite_double(F.col("__lat")).alias("lat"),
        _finite_double(F.col("__lng")).alias("lng"),
        F.when(feed == "driver", F.coalesce(body["status"] == "F", F.lit(False)) & J.truthy(body["shiftIn"]))
        .alias("is_free"),
        F.when(feed == "passenger", J.array_length(body["availableDrivers"])).alias("n_drivers"),
        tb.bucket_down(F.col("event_s"), settings.window_seconds).alias("bucket_s"),
    )
    return s2.with_cell_id(typed, "lat", "lng", "cell", settings.cell_level)


def accepted_events(messages: DataFrame, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Normalized rows of messages that passed the type check."""
    return normalize(messages, settings).where(F.col("accepted"))


def counted_events(messages: DataFrame, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Events that the metrics count: a time, a cell and a model, and a trip, an
    app open or a free on-shift driver.  Every message row counts, copies too."""
    events = accepted_events(messages, settings)
    countable = (
        (F.col("feed") == "trip")
        | (F.col("feed") == "passenger")
        | ((F.col("feed") == "driver") & F.col("is_free"))
    )
    return events.where(
        F.col("event_s").isNotNull()
        & F.col("cell").isNotNull()
        & F.col("vehicle_model").isNotNull()
        & countable
    )


def ride_events(messages: DataFrame, settings: JobSettings = DEFAULT_SETTINGS) -> DataFrame:
    """One typed row per distinct accepted message id, with its number of copies.

    Redelivered copies are identical, so the rows are normalized first and the
    narrow result is grouped by ``msg_id`` (partial aggregation folds copies
    before the shuffle).
    """
    events = accepted_events(messages, settings).select(
        "msg_id", "feed", "event_id", "arrival_ts", "event_s", "bucket_s",
        "vehicle_model", "lat", "lng", "cell", "is_free", "n_drivers",
    )
    keep = [c for c in events.columns if c != "msg_id"]
    grouped = events.groupBy("msg_id").agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.any_value(c).alias(c) for c in keep],
    )
    return grouped.select(
        "msg_id",
        F.col("feed").alias("family"),
        "event_id",
        "copies",
        "arrival_ts",
        tb.to_ntz(F.col("event_s")).alias("event_time"),
        tb.to_ntz(F.col("bucket_s")).alias("bucket"),
        "vehicle_model",
        "lat",
        "lng",
        s2.cell_text(F.col("cell")).alias("cell_id"),
        "is_free",
        F.col("n_drivers").cast("int").alias("n_drivers"),
    )
