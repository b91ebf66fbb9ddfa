"""The log topic: connection options, the Kafka source, and decoding records.

Records have Kafka's fixed source schema.  A landed copy of the topic with the
same schema (Parquet) can stand in for the broker, which is how a topic is
replayed for backfills and tests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logsift.functions import decode_payload
from logsift.sources.files import ANY_AGE

LOG_TOPIC = "logs"

KAFKA_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

_PLAIN_LOGIN = "org.apache.kafka.common.security.plain.PlainLoginModule required "
SECRET_OPTIONS = ("kafka.sasl.jaas.config", "kafka.ssl.truststore.password")


def _jaas_quote(c: Column) -> Column:
    """Precede each backslash and double quote with a backslash."""
    return F.regexp_replace(c, r'([\\"])', r"\\$1")


def connection_options(profiles: DataFrame) -> DataFrame:
    """One row per broker profile: ``profile`` and the Kafka source ``options`` map.

    Always: servers, topic, latest starting offsets, tolerate lost offsets and
    the security protocol.  SSL and SASL_SSL add the truststore and host-name
    checking (on unless ``endpoint_check`` is false); SASL_* adds the mechanism
    and, for PLAIN with a username, a JAAS login with escaped credentials.
    Absent settings are left out of the map.
    """
    protocol = F.upper(F.col("security_protocol"))
    tls = protocol.isin("SASL_SSL", "SSL")
    sasl = protocol.startswith("SASL_")
    plain_login = sasl & (F.col("sasl_mechanism") == "PLAIN") & F.col("username").isNotNull()
    jaas = F.concat(
        F.lit(_PLAIN_LOGIN),
        F.lit('username="'), _jaas_quote(F.col("username")),
        F.lit('" password="'), _jaas_quote(F.coalesce(F.col("password"), F.lit(""))),
        F.lit('";'),
    )
    entries = [
        ("kafka.bootstrap.servers", F.col("bootstrap_servers")),
        ("subscribe", F.col("log_topic")),
        ("startingOffsets", F.lit("latest")),
        ("failOnDataLoss", F.lit("false")),
        ("kafka.security.protocol", F.col("security_protocol")),
        ("kafka.ssl.truststore.location", F.when(tls, F.col("truststore_location"))),
        ("kafka.ssl.truststore.password", F.when(tls, F.col("truststore_password"))),
        ("kafka.ssl.endpoint.identification.algorithm",
         F.when(tls, F.when(F.col("endpoint_check") == F.lit(False), F.lit("")).otherwise(F.lit("https")))),
        ("kafka.sasl.mechanism", F.when(sasl, F.col("sasl_mechanism"))),
        ("kafka.sasl.jaas.config", F.when(plain_login, jaas)),
    ]
    pairs = F.array(*[
        F.struct(F.lit(k).alias("key"), v.cast("string").alias("value")) for k, v in entries
    ])
    present = F.filter(pairs, lambda e: e["value"].isNotNull())
    return profiles.select("profile", F.map_from_entries(present).alias("options"))


def profile_options(profiles: DataFrame, profile: str) -> dict[str, str]:
    """Options of one named profile as a dict, for starting a source or sink."""
    rows = connection_options(profiles.where(F.col("profile") == profile)).take(2)
    if len(rows) != 1:
        raise ValueError(f"expected one broker profile named {profile!r}, found {len(rows)}")
    return dict(rows[0]["options"])


def masked(df: DataFrame) -> DataFrame:
    """``df`` with secrets masked wherever it holds connection settings, safe to show."""
    def mask(name: str, kind: str) -> Column:
        if kind == "map<string,string>":
            return F.transform_values(
                name, lambda k, v: F.when(k.isin(*SECRET_OPTIONS), F.lit("***")).otherwise(v))
        return F.when(F.col(name).isNotNull(), F.lit("***"))

    return df.withColumns({
        name: mask(name, kind) for name, kind in df.dtypes
        if kind == "map<string,string>" or name.endswith("password")})


def redacted(options: dict[str, str]) -> dict[str, str]:
    """The options with secrets masked, safe to log."""
    return {k: ("***" if k in SECRET_OPTIONS else v) for k, v in options.items()}


def producer_options(options: dict[str, str]) -> dict[str, str]:
    """Source options reduced to what a Kafka sink accepts (connection settings)."""
    return {k: v for k, v in options.items() if k.startswith("kafka.")}


def read_kafka(
    spark: SparkSession,
    options: dict[str, str],
    streaming: bool = True,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """Records of the subscribed topic from the brokers (needs the Kafka connector).

    ``max_offsets_per_trigger`` bounds a micro-batch (back-pressure after a
    restart or an outage); ``min_partitions`` splits large topic partitions
    into more Spark tasks, so that parsing uses every core.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").options(**options)
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def read_landed_records(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    max_files: int | None = None,
) -> DataFrame:
    """A landed copy of the topic in Kafka's record schema, as a table or a stream.

    A stream reads a folder or a glob, files of any age included.
    """
    reader = spark.readStream if streaming else spark.read
    reader = reader.schema(KAFKA_SCHEMA)
    if streaming:
        reader = reader.option("maxFileAge", ANY_AGE)
    if streaming and max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def topic_records(records: DataFrame, topic: str = LOG_TOPIC) -> DataFrame:
    """Records of exactly ``topic``; producers writing other topics are not read."""
    return records.where(F.col("topic") == topic)


def decode_records(records: DataFrame) -> DataFrame:
    """(partition, offset, record_time, line): the payload as text, key dropped."""
    return records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("record_time"),
        decode_payload("value").alias("line"),
    )
