"""CLI commands for model training, clustering, matrix decomposition and pattern mining on raw files."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeworks.cli.commands import (
    INPUT_OPTION,
    OUTPUT_OPTION,
    Option,
    command,
    key_value_option,
    option,
)
from gaugeworks.functions.text import split_on_whitespace
from gaugeworks.functions.vectors import project
from gaugeworks.jobs import documents, ratings
from gaugeworks.learning import clustering, text_models, trials
from gaugeworks.learning.fitting import predict, save_model
from gaugeworks.operators import matrix, mining, statistics
from gaugeworks.operators.sampling import split_train_test
from gaugeworks.operators.term_weights import english_stop_words
from gaugeworks.reporting import log_metrics
from gaugeworks.sources.delimited import read_ratings
from gaugeworks.sources.files import read_numbered_lines, write_parquet
from gaugeworks.sources.vector_text import DENSE_LAYOUTS, VectorDataset, read_vectors

MODEL = option("--model", "the folder in which the model is published", required=True)
MATRIX_ANALYSES = ("summary", "correlations", "cosines", "pca", "svd")


def _layout_option(default: str) -> Option:
    return option(
        "--layout",
        "how a line holds a vector",
        choices=["libsvm", *DENSE_LAYOUTS],
        default=default,
    )


@command(
    option(
        "learner", "what to train", choices=[*trials.CLASSIFIERS, *trials.REGRESSORS]
    ),
    INPUT_OPTION,
    _layout_option("libsvm"),
    MODEL,
    option(
        "--test-input",
        "files to test on; without them, part of the input is held out",
        nargs="+",
    ),
    option("--test-share", "the part to hold out", type=float, default=0.2),
    key_value_option("settings of Spark's learner, such as maxDepth=8 or regParam=0.1"),
)
def train(spark: SparkSession, args: Namespace) -> None:
    """Train a classifier or regressor on labelled vectors, log evaluation metrics and save the model."""
    dataset = read_vectors(spark, args.input, args.layout)
    if args.test_input:
        train_df = dataset.rows
        test_df = read_vectors(spark, args.test_input, args.layout, dataset.width).rows
    else:
        split_df = split_train_test(dataset.rows, "id", test_share=args.test_share)
        train_df = split_df.filter("NOT held_out")
        test_df = split_df.filter("held_out")
    model = trials.train_by_name(args.learner, train_df, dict(args.set))
    log_metrics(
        "trained_model",
        training=trials.quality(args.learner, model, train_df),
        test=trials.quality(args.learner, model, test_df),
        saved_in=save_model(spark, model, args.model),
    )


@command(
    INPUT_OPTION,
    _layout_option("unlabelled"),
    OUTPUT_OPTION,
    MODEL,
    option("-k", "the number of clusters", type=int, required=True),
    option("--iterations", "the most refinements", type=int, default=20),
    option(
        "--start",
        "how the first centres are chosen",
        choices=["k-means||", "random"],
        default="k-means||",
    ),
)
def cluster(spark: SparkSession, args: Namespace) -> None:
    """Cluster vectors with k-means, log the training cost, and write each vector with its cluster as Parquet."""
    points_df = read_vectors(spark, args.input, args.layout).rows
    model = clustering.kmeans(points_df, args.k, args.iterations, args.start)
    log_metrics(
        "kmeans",
        cost=model.summary.trainingCost,
        saved_in=save_model(spark, model, args.model),
    )
    write_parquet(predict(model, points_df), args.output)


def _run_analysis(dataset: VectorDataset, args: Namespace) -> DataFrame:
    df, num_features = dataset.dense(), dataset.width
    match args.analysis:
        case "summary":
            return statistics.vector_summary(df, "features")
        case "correlations" if args.layout == "unlabelled":
            return statistics.correlation_matrix(df, "features", num_features)
        case "correlations":
            return statistics.correlation(df, "label", "features", num_features)
        case "cosines":
            return matrix.column_cosine(df, "features", num_features)
        case "pca":
            projection_matrix = matrix.pca(df, "features", num_features, args.k)
            log_metrics("principal_components", components=projection_matrix.tolist())
        case _:
            singular_values, right_vectors = matrix.svd(
                df, "features", num_features, args.k
            )
            log_metrics(
                "singular_values",
                values=singular_values.tolist(),
                right_vectors=right_vectors.tolist(),
            )
            projection_matrix = right_vectors / singular_values[:, None]
    return df.withColumn("projection", project("features", projection_matrix))


@command(
    option("analysis", "what to compute", choices=MATRIX_ANALYSES),
    INPUT_OPTION,
    _layout_option("unlabelled"),
    OUTPUT_OPTION,
    option("-k", "for pca and svd: the number of components", type=int, default=3),
)
def analyse_vectors(spark: SparkSession, args: Namespace) -> None:
    """Summarise, correlate or decompose a tall matrix of vectors, and write the result as Parquet."""
    write_parquet(
        _run_analysis(read_vectors(spark, args.input, args.layout), args), args.output
    )


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    option(
        "--min-support",
        "the share of the baskets that must hold an itemset",
        type=float,
        default=0.3,
    ),
    option(
        "--min-confidence",
        "the share of the cases in which a rule must hold",
        type=float,
        default=0.8,
    ),
)
def mine_baskets(spark: SparkSession, args: Namespace) -> None:
    """Write frequent itemsets and association rules mined from files with one basket per line."""
    items_df = read_numbered_lines(spark, args.input).select(
        "id", F.explode(split_on_whitespace("line")).alias("item")
    )
    itemsets_df = write_parquet(
        mining.frequent_itemsets(items_df, "id", "item", args.min_support),
        f"{args.output}/itemsets",
    )
    write_parquet(
        mining.association_rules(itemsets_df, args.min_confidence),
        f"{args.output}/rules",
    )


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    option("-k", "the number of topics", type=int, default=20),
    option("--iterations", "the number of refinements", type=int, default=10),
    option("--vocabulary", "the number of terms to model", type=int, default=10_000),
    option("--optimizer", "how to learn", choices=["em", "online"], default="em"),
    option("--document-prior", "the concentration of a document's topics", type=float),
    option("--topic-prior", "the concentration of a topic's terms", type=float),
    option(
        "--bound",
        "also report the variational bound on the likelihood",
        action="store_true",
    ),
    option(
        "--stop-words",
        "words to leave out beside the English ones",
        nargs="+",
        default=[],
    ),
)
def topics(spark: SparkSession, args: Namespace) -> None:
    """Train LDA on one document per line and write the model, top terms and per-document topic distributions."""
    docs_df = write_parquet(
        read_numbered_lines(spark, args.input).toDF("id", "text"),
        f"{args.output}/documents",
    )
    lda_args = (args.k, args.iterations, args.vocabulary, args.optimizer)
    priors = {"document_prior": args.document_prior, "topic_prior": args.topic_prior}
    lda_result = text_models.train_lda(
        docs_df, english_stop_words(args.stop_words), *lda_args, **priors
    )
    bound = (
        text_models.compute_likelihood_bound(lda_result.model, docs_df)
        if args.bound
        else None
    )
    log_metrics(
        "topics",
        log_likelihood=lda_result.log_likelihood,
        perplexity=lda_result.perplexity,
        bound=bound,
    )
    save_model(spark, lda_result.model, f"{args.output}/model")
    write_parquet(lda_result.terms, f"{args.output}/terms")
    write_parquet(lda_result.mixtures, f"{args.output}/mixtures")


@command(
    option("--input", "Parquet with doc_id and text", required=True),
    option("--labels", "Parquet with doc_id and a quality of 0 or 1", required=True),
    OUTPUT_OPTION,
)
def classify_text(spark: SparkSession, args: Namespace) -> None:
    """Classify documents with a model selected by cross-validation and write the predictions as Parquet."""
    docs_df = spark.read.parquet(args.input).selectExpr("doc_id AS id", "text").dropna()
    labels_df = spark.read.parquet(args.labels).selectExpr(
        "doc_id AS id", "quality AS label"
    )
    write_parquet(
        documents.classify_by_cross_validation(docs_df, labels_df), args.output
    )


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    MODEL,
    key_value_option("rank, iterations or penalty of the factorisation"),
)
def predict_ratings(spark: SparkSession, args: Namespace) -> None:
    """Run matrix factorisation on 'user::movie::rating::time' lines and write the predicted ratings as Parquet."""
    write_parquet(
        ratings.predict_ratings(
            read_ratings(spark, args.input), args.model, **dict(args.set)
        ),
        args.output,
    )


@command(
    INPUT_OPTION,
    OUTPUT_OPTION,
    key_value_option("rank, iterations or penalty of the factorisation"),
)
def predict_likes(spark: SparkSession, args: Namespace) -> None:
    """Treat 'user::movie::rating::time' lines as implicit feedback and write the preference scores as Parquet."""
    write_parquet(
        ratings.predict_likes(read_ratings(spark, args.input), **dict(args.set)),
        args.output,
    )
