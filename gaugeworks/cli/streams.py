"""CLI commands for streaming jobs. Each job resumes from its checkpoint on restart."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from gaugeworks.cli.commands import Option, command, key_value_option, option
from gaugeworks.jobs import counters, messages, word_streams
from gaugeworks.operators.aggregates import explode_words
from gaugeworks.sources.delimited import parse_delimited
from gaugeworks.sources.vector_text import (
    DENSE_LAYOUTS,
    is_readable,
    parse_labeled_vectors,
)
from gaugeworks.streaming import clicks, online, words
from gaugeworks.streaming.counts import stream_running_count
from gaugeworks.streaming.experiments import ExperimentConfig, stream_ab_test
from gaugeworks.streaming.runs import StreamRun
from gaugeworks.streaming.sources import stream_kafka, stream_lines, stream_whole_files

WORD_COUNTS = ("per-second", "unblocked", "running", "windowed")
CLICK_METRICS = {
    "page-counts": clicks.page_counts,
    "sliding-page-counts": clicks.sliding_page_counts,
    "error-rate": clicks.error_rate,
    "active-users": clicks.active_users,
}
ONLINE_MODELS = {
    "k-means": online.StreamingKMeans,
    "linear": online.StreamingLinearRegression,
    "logistic": online.StreamingLogisticRegression,
}

SOURCE = option(
    "--source",
    "socket://host:port, kafka://servers/topics, or a folder of text files",
    required=True,
)
MAX_DELAY = option(
    "--max-delay",
    "close windows after this long, such as '1 hour'; else late rows always count",
)
ONLINE_MODEL = (
    option("kind", "the kind of model", choices=ONLINE_MODELS),
    option("--width", "the number of features", type=int, required=True),
    option(
        "--layout",
        "how a line holds a vector",
        choices=DENSE_LAYOUTS,
        default="brackets",
    ),
    key_value_option("for k-means: k and decay"),
)


def _stream_run_options(
    default_interval: str, output: str = "the folder that receives each batch's result"
) -> list[Option]:
    return [
        option(
            "--checkpoint",
            "the recovery folder; use the same one to resume",
            required=True,
        ),
        option("--output", output, required=True),
        option("--interval", "the time between batches", default=default_interval),
        option("--once", "process what has arrived, then end", action="store_true"),
    ]


def _build_stream_run(args: Namespace, max_delay: str | None = None) -> StreamRun:
    return StreamRun(
        args.checkpoint, args.output, None if args.once else args.interval, max_delay
    )


@command(
    option("--source", "the folder in which counter files arrive", required=True),
    *_stream_run_options("1 minute", output="the folder of the usage table"),
)
def watch_counters(spark: SparkSession, args: Namespace) -> None:
    """Upsert file system usage into a table as counter XML files arrive; later files take precedence."""
    counters.keep_usage_current(
        stream_whole_files(spark, args.source), _build_stream_run(args)
    )


@command(
    option("--broker", "the Kafka bootstrap servers", required=True),
    option("--topic", "the topic of Avro name records", required=True),
    *_stream_run_options("20 seconds"),
)
def ingest_names(spark: SparkSession, args: Namespace) -> None:
    """Ingest Avro name records from the earliest offset of a Kafka topic, quarantining invalid messages."""
    messages.ingest_names(
        stream_kafka(spark, args.broker, args.topic), _build_stream_run(args)
    )


@command(
    SOURCE,
    *_stream_run_options("1 second"),
    option("--count", "what to count", choices=WORD_COUNTS, default="per-second"),
    option(
        "--blocked",
        "the words that 'unblocked' leaves out",
        nargs="*",
        default=word_streams.BLOCKED_WORDS,
    ),
    option("--length", "the seconds in a window", type=int, default=10),
    option(
        "--slide",
        "the seconds between windows; without it they do not overlap",
        type=int,
    ),
    MAX_DELAY,
)
def stream_words(spark: SparkSession, args: Namespace) -> None:
    """Count words in a text stream."""
    lines_df = stream_lines(spark, args.source)
    stream_run = _build_stream_run(args, args.max_delay)
    match args.count:
        case "per-second":
            words.stream_batch_word_count(lines_df, stream_run)
        case "unblocked":
            words.stream_blocklist_count(lines_df, stream_run, args.blocked)
        case "running":
            stream_running_count(explode_words(lines_df), stream_run, "word")
        case "windowed":
            words.stream_window_word_count(
                lines_df, stream_run, args.length, args.slide
            )


@command(
    SOURCE,
    *_stream_run_options("2 seconds"),
    option("statement", "SQL over the view words(sent_at, word)"),
)
def stream_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query over the words in each micro-batch of a text stream."""
    words.stream_batch_sql(
        stream_lines(spark, args.source), _build_stream_run(args), args.statement
    )


@command(
    option("metric", "what to watch", choices=[*CLICK_METRICS, "known-users"]),
    SOURCE,
    *_stream_run_options("1 second"),
    option("--users", "for known-users: Parquet with user_id and the columns to add"),
    MAX_DELAY,
)
def watch_clicks(spark: SparkSession, args: Namespace) -> None:
    """Monitor a clickstream with tab-separated URL, status, zip code and user fields."""
    page_views_df = clicks.parse_page_views(stream_lines(spark, args.source))
    if args.metric in CLICK_METRICS:
        CLICK_METRICS[args.metric](
            page_views_df, _build_stream_run(args, args.max_delay)
        )
    elif args.users:
        clicks.stream_enrich(
            page_views_df,
            _build_stream_run(args),
            spark.read.parquet(args.users),
            "user_id",
        )
    else:
        raise SystemExit("known-users needs --users")


@command(
    SOURCE,
    *_stream_run_options("5 seconds"),
    option(
        "--end-at-stop", "end as soon as the experiment may stop", action="store_true"
    ),
    key_value_option(
        "seconds, alpha, max_intervals, peace or window of the experiment"
    ),
)
def ab_test(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming A/B test on 'treated,value' lines such as 'true,12.5'."""
    observations_df = parse_delimited(
        stream_lines(spark, args.source), "treated boolean, value double", strict=False
    )
    stream_ab_test(
        observations_df,
        _build_stream_run(args),
        "sent_at",
        "treated",
        "value",
        ExperimentConfig(**dict(args.set)),
        args.end_at_stop,
    )


def _build_online_model(
    spark: SparkSession, args: Namespace, folder: str
) -> online.OnlineModel:
    return ONLINE_MODELS[args.kind](spark, folder, args.width, **dict(args.set))


def _read_vector_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    parsed_df = parse_labeled_vectors(stream_lines(spark, args.source), args.layout)
    return parsed_df.filter(is_readable(args.layout, args.width))


@command(
    *ONLINE_MODEL,
    SOURCE,
    *_stream_run_options("1 second", output="the folder of the model"),
)
def learn_online(spark: SparkSession, args: Namespace) -> None:
    """Update a model on each micro-batch of a vector stream, skipping malformed lines."""
    _build_online_model(spark, args, args.output).train_on(
        _read_vector_stream(spark, args), _build_stream_run(args)
    )


@command(
    *ONLINE_MODEL,
    SOURCE,
    *_stream_run_options("1 second"),
    option("--model", "the folder of the model", required=True),
)
def score_online(spark: SparkSession, args: Namespace) -> None:
    """Score a vector stream with the latest model state written by learn-online."""
    _build_online_model(spark, args, args.model).predict_on(
        _read_vector_stream(spark, args), _build_stream_run(args)
    )
