"""Produce input for the other jobs by writing events as broker messages or log files."""

from pyspark.sql import DataFrame, SparkSession

from clickloom.functions.loglines import Layout
from clickloom.operators.codec import encode_lines, encode_messages
from clickloom.operators.synthetic import TrafficConfig, generate_events
from clickloom.sources.messages import MessageSink
from clickloom.sources.textfiles import LINES_PER_FILE, read_dictionary, write_lines


def generate_from_lists(
    spark: SparkSession, products_path: str, referrers_path: str, config: TrafficConfig
) -> DataFrame:
    """Generate synthetic events, sampling products and referrers from two list files."""
    products = read_dictionary(spark, products_path)
    return generate_events(products, read_dictionary(spark, referrers_path), config)


def publish_events(
    events: DataFrame, sink: MessageSink, layout: Layout = Layout.PAGE_FIRST
) -> None:
    """Publish every event as a keyless UTF-8 message, directly from the executors."""
    sink.publish(encode_messages(events, layout))


def export_events(
    events: DataFrame,
    folder: str,
    layout: Layout = Layout.PAGE_FIRST,
    lines_per_file: int = LINES_PER_FILE,
) -> None:
    """Append every event to a folder of log files, in the batch job's input format."""
    write_lines(encode_lines(events, layout), folder, lines_per_file)
