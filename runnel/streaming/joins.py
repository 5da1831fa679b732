"""Live joins of the order and product topics, published to an order_detail topic.

Both topics are streams of their own, and either may run ahead. What has arrived waits in Spark's state store for
partners that come later. Without a time bound it waits for ever; with one, each side is dropped as soon as the other
side's watermark shows that no partner can come any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from runnel.plans.topics import ORDER_DETAIL_SINK, order_side, product_side
from runnel.session import run_folder
from runnel.sources.decoded import ORDER_FIELDS, PRODUCT_FIELDS, decode_json
from runnel.sources.sinks import by_key, insert_by_position, json_value
from runnel.sources.topics import topic
from runnel.sources.written_topics import append_to_topic, read_written_topic
from runnel.streaming.sources import stream_table, writer_id

TIMED_DETAIL = ("order_partition int, order_offset bigint, product_partition int, product_offset bigint, order_id string, "
                "product_id string, price decimal(38,18), order_create_time string, product_create_time string, "
                "order_proctime timestamp, product_proctime timestamp")
MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def join_orders_products(order_messages: DataFrame, product_messages: DataFrame, within_seconds: int | None = None,
                         spread: int = 4) -> DataFrame:
    """Join two message streams: each order meets every product message of its product, whichever came first.

    With ``within_seconds`` the two must have arrived within that time of each other. Arrival times then have to come
    in order, ten seconds of disorder aside. The orders of one product are dealt over ``spread`` tasks, each of which
    holds that product's messages, so that a busy product doesn't fill one state.
    """
    orders = order_side(decode_json(topic(order_messages, "order_events"), ORDER_FIELDS)).withColumn(
        "_part", F.pmod(F.xxhash64("order_partition", "order_offset"), F.lit(spread)))
    products = product_side(decode_json(topic(product_messages, "product_events"), PRODUCT_FIELDS)).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(spread - 1)))).withColumn("_copy", F.col("_copy").cast("long"))
    pairs = (F.col("_opid") == F.col("product_id")) & (F.col("_part") == F.col("_copy"))
    if within_seconds is not None:
        orders = orders.withWatermark("order_proctime", "10 seconds")
        products = products.withWatermark("product_proctime", "10 seconds")
        bound = F.expr(f"INTERVAL {int(within_seconds)} SECONDS")
        pairs = (pairs & (F.col("product_proctime") >= F.col("order_proctime") - bound)
                 & (F.col("product_proctime") <= F.col("order_proctime") + bound))
    return orders.join(products, pairs).drop("_opid", "_part", "_copy")


def publish_stream(rows: DataFrame, schema: str, path: str, checkpoint: str, topic_name: str = "order_detail",
                   partitions: int = 4):
    """Append a stream to the topic at ``path`` as JSON messages keyed by their order, each once.

    The stream's columns are bound to ``schema`` by position.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bound = insert_by_position(batch, StructType.fromDDL(schema))
        messages = bound.select(F.col("order_id").alias("key"), json_value(bound.columns, MICROSECONDS).alias("value"))
        append_to_topic(by_key(messages, "key", partitions), path, topic_name, writer_id(spark, checkpoint), batch_id)

    return (rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
            .trigger(availableNow=True).start())


def read_published(spark: SparkSession, schema: str, path: str) -> DataFrame:
    """The topic at ``path`` read back: its messages' envelope and fields."""
    fields = F.from_json(F.col("value").cast("string"), schema, {"timestampFormat": MICROSECONDS, "timeZone": "UTC"})
    return read_written_topic(spark, path).select("partition", "offset", "timestamp", fields.alias("row"))


def publish_order_details(orders: DataFrame, products: DataFrame, path: str, checkpoint: str):
    """Start the live order_detail topic from two message streams."""
    details = join_orders_products(orders, products).select(
        "order_id", "product_id", "price", "order_create_time", "product_create_time")
    return publish_stream(details, ORDER_DETAIL_SINK, path, checkpoint)


def publish_close_order_details(orders: DataFrame, products: DataFrame, path: str, checkpoint: str, seconds: int = 30):
    """The same of messages that arrive within ``seconds`` of each other, with their places in both topics."""
    details = join_orders_products(orders, products, seconds).select(*StructType.fromDDL(TIMED_DETAIL).names)
    return publish_stream(details, TIMED_DETAIL, path, checkpoint)


def stream_order_detail_topic(spark: SparkSession, base: str) -> DataFrame:
    """Join the order and product topics live and read back the order_detail topic that this feeds."""
    run = run_folder(spark, "order-detail")
    publish_order_details(stream_table(spark, base, "topic_messages"), stream_table(spark, base, "topic_messages"),
                          f"{run}/topic", f"{run}/checkpoint").awaitTermination()
    return read_published(spark, ORDER_DETAIL_SINK, f"{run}/topic").select("partition", "offset", "timestamp", "row.*")


def stream_order_product_within_30s(spark: SparkSession, base: str) -> DataFrame:
    """Join orders and products live where both arrive within 30 seconds, and read back the topic that this feeds."""
    run = run_folder(spark, "close-order-detail")
    publish_close_order_details(stream_table(spark, base, "topic_messages"), stream_table(spark, base, "topic_messages"),
                                f"{run}/topic", f"{run}/checkpoint").awaitTermination()
    return read_published(spark, TIMED_DETAIL, f"{run}/topic").select("row.*")
