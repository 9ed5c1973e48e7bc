"""CLI commands for data loading, reporting and graph analysis on raw files."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from gaugeworks.cli.commands import (
    INPUT_OPTION,
    OUTPUT_OPTION,
    PROPERTIES_OPTION,
    command,
    database,
    option,
)
from gaugeworks.jobs import airports, counters, followers, housing, weblogs
from gaugeworks.operators.aggregates import sorted_word_count
from gaugeworks.operators.graph import paths, ranking, structure
from gaugeworks.operators.weblogs import access_log_stats
from gaugeworks.sources.delimited import read_edge_list
from gaugeworks.sources.files import (
    read_numbered_lines,
    read_text,
    read_whole_files,
    write_parquet,
    write_text,
)

GRAPH_ANALYSES = {
    "settled-ranks": ranking.pagerank_converged,
    "components": paths.connected_components,
    "reachable": paths.transitive_closure,
    "triangles": structure.triangle_count,
    "degrees": structure.degree_histogram,
}


@command(
    INPUT_OPTION,
    option("--output", "a new folder for the list of unusable files", required=True),
    option("--url", "the JDBC URL of the database", required=True),
    PROPERTIES_OPTION,
)
def load_counters(spark: SparkSession, args: Namespace) -> None:
    """Append file system usage from counter XML files to a database table."""
    counters.load_file_system_usage(
        read_whole_files(spark, args.input), database(args), args.output
    )


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    option(
        "--country", "the exact name of the country", default=airports.UNITED_STATES
    ),
)
def extract_airports(spark: SparkSession, args: Namespace) -> None:
    """Extract the name and city of a country's airports from a CSV file."""
    airports.extract_country(
        airports.parse_airports(read_text(spark, args.input)), args.output, args.country
    )


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    option(
        "--fraction", "how often a line is drawn on average", type=float, default=0.1
    ),
    option("--seed", "the same seed draws the same sample", default="0"),
)
def sample_logs(spark: SparkSession, args: Namespace) -> None:
    """Write a sample of lines from tab-separated web logs, excluding headers."""
    weblogs.sample_logs(
        [read_numbered_lines(spark, args.input, "line_id")],
        args.output,
        args.fraction,
        args.seed,
    )


@command(
    option("--input", "the two logs", nargs=2, required=True),
    OUTPUT_OPTION,
    option("--single-file", "write one file", action="store_true"),
)
def same_hosts(spark: SparkSession, args: Namespace) -> None:
    """Write the hosts common to two tab-separated web logs."""
    weblogs.find_common_hosts(
        *[read_text(spark, path) for path in args.input], args.output, args.single_file
    )


@command(INPUT_OPTION, OUTPUT_OPTION)
def access_log(spark: SparkSession, args: Namespace) -> None:
    """Write request and byte totals per client, user and request from combined-format logs as Parquet."""
    write_parquet(access_log_stats(read_text(spark, args.input)), args.output)


@command(INPUT_OPTION, OUTPUT_OPTION)
def word_count(spark: SparkSession, args: Namespace) -> None:
    """Count words in text files and write them as Parquet, sorted by descending frequency."""
    write_parquet(sorted_word_count(read_text(spark, args.input)), args.output)


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    option(
        "--by",
        "what to average over",
        choices=["location", "bedrooms"],
        default="location",
    ),
    option("--schema", "the columns and their types as DDL; inferred if left out"),
)
def house_prices(spark: SparkSession, args: Namespace) -> None:
    """Compute average listing prices from CSV files with a header and write them as Parquet."""
    aggregate_prices = (
        housing.price_by_location
        if args.by == "location"
        else housing.price_by_bedrooms
    )
    write_parquet(
        aggregate_prices(housing.read_listings_csv(spark, args.input, args.schema)),
        args.output,
    )


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    option("--iterations", "how often ranks are passed on", type=int, default=10),
    option(
        "--linked-only",
        "count each link once and drop vertices that receive nothing",
        action="store_true",
    ),
)
def pagerank(spark: SparkSession, args: Namespace) -> None:
    """Run PageRank on a 'source target' edge list and write tab-separated ids and ranks."""
    edges_df = read_edge_list(spark, args.input)
    if args.linked_only:
        write_text(
            ranking.pagerank_links(edges_df, args.iterations),
            args.output,
            F.concat_ws("\t", "id", "rank"),
        )
    else:
        followers.rank_and_save(edges_df, args.output, args.iterations)


@command(
    option("analysis", "what to compute", choices=GRAPH_ANALYSES),
    INPUT_OPTION,
    OUTPUT_OPTION,
)
def graph(spark: SparkSession, args: Namespace) -> None:
    """Run a graph analysis on a 'source target' edge list and write the result as Parquet."""
    write_parquet(
        GRAPH_ANALYSES[args.analysis](read_edge_list(spark, args.input)), args.output
    )
