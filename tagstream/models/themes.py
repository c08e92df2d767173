"""Topic modelling on post text, without using tags.

The post-by-word TF-IDF matrix is factorised into non-negative themes by alternating least
squares (Kim and Park, "Nonnegative Matrix Factorization Based on Alternating Nonnegativity
Constrained Least Squares", 2008). Every iteration uses all posts and the full vocabulary.

Posts are hash-partitioned into blocks of bounded size. In each iteration, a block receives the
weights for its vocabulary, solves for its post weights, and emits one partial sum per word. Word
weights are therefore shuffled once per block and word instead of once per occurrence, and post
weights are never stored or shuffled.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagstream.functions.columns import typed_literal, total
from tagstream.functions.draws import random_int
from tagstream.functions.text import extract_words
from tagstream.operators.balance import skew_aware_join
from tagstream.operators.ordered import top_k
from tagstream.session import get_shuffle_partitions
from tagstream.sources.storage import stage, stage_measured

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_TOP_WORDS = 10

_COORDINATE_DESCENT_SWEEPS = 20
# A theme's top words must have at least this fraction of its highest word weight.
_MIN_WEIGHT_FRACTION = 0.05
_RIDGE_PENALTY = 1e-12
_SOLVER_BATCH_SIZE = 10_000
# Approximate block size, counting post text and theme weights.
_BLOCK_BYTES = 2**25
_PACKED_BLOCK_SCHEMA = "dealt long, copies long, slots array<int>, slot int, word string, n_posts long, block long"


@dataclass(frozen=True)
class Themes:
    """Each theme's top words and each post's theme distribution (``mix``), which sums to 1."""

    leading_words: list[list[str]]
    mixes: DataFrame

    def by_post(self) -> DataFrame:
        """Return ``(seq, theme, theme_words, mix)`` with each post's dominant theme, if any."""
        max_proportion = F.array_max("mix")
        theme = F.when(
            max_proportion > F.array_min("mix"),
            F.array_position("mix", max_proportion) - 1,
        )
        top_words = typed_literal(self.leading_words, "array<array<string>>")
        return self.mixes.withColumn("theme", theme.cast("int")).select(
            "seq", "theme", top_words[F.col("theme")].alias("theme_words"), "mix"
        )


@dataclass(frozen=True)
class _Factor:
    """A factor matrix (rows of a ``key`` and one weight per theme) and its Gram matrix."""

    rows: DataFrame
    gram: np.ndarray

    @classmethod
    def stored(cls, df: DataFrame) -> "_Factor":
        theme_cols = df.columns[1:]
        gram_sql = ", ".join(
            f"sum({min(a, b)} * {max(a, b)})" for a in theme_cols for b in theme_cols
        )
        df, metrics = stage_measured(df, gram=F.expr(f"array({gram_sql})"))
        return cls(df, np.reshape(metrics["gram"], (len(theme_cols), -1)))

    @property
    def key(self) -> str:
        return self.rows.columns[0]

    @property
    def themes(self) -> list[str]:
        return self.rows.columns[1:]


def _pack_block(posts: pa.Table) -> pa.Table:
    """Dictionary-encode a block into one table of bag-of-words rows and vocabulary rows.

    Each word gets a block-local index (``slot``), and each post a sorted list of those indices.
    Rows with the same ``seq`` are merged into one post with all their words; ``copies`` records
    the number of merged rows.
    """
    post_indices = pc.dictionary_encode(
        posts["seq"].combine_chunks(), "encode"
    ).indices.to_numpy()
    _, first_indices, row_counts = np.unique(
        post_indices, return_index=True, return_counts=True
    )
    word_lists = posts["words"].combine_chunks()
    tokens = word_lists.flatten().dictionary_encode()
    n_words = len(tokens.dictionary)
    token_post_indices = np.repeat(
        post_indices.astype(np.int64), word_lists.value_lengths().to_numpy()
    )
    flat_indices = np.sort(token_post_indices * n_words + tokens.indices.to_numpy())
    word_indices = (flat_indices % max(n_words, 1)).astype(np.int32)
    offsets = np.searchsorted(
        flat_indices, np.arange(len(first_indices) + 1) * n_words
    ).astype(np.int32)
    bags = (
        posts.select(["seq", "dealt"])
        .take(first_indices)
        .append_column("copies", pa.array(row_counts))
    )
    bags = bags.append_column("slots", pa.ListArray.from_arrays(offsets, word_indices))
    vocabulary = {
        "slot": np.arange(n_words, dtype=np.int32),
        "word": tokens.dictionary,
        "n_posts": np.bincount(
            word_indices[np.diff(flat_indices, prepend=-1) > 0], minlength=n_words
        ),
    }
    packed = pa.concat_tables([bags, pa.table(vocabulary)], promote_options="default")
    return packed.append_column("block", pa.repeat(posts["block"][0], len(packed)))


def _solve_nnls(gram: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Solve non-negative least squares for each column of ``targets`` by coordinate descent."""
    solution = np.maximum(np.linalg.pinv(gram) @ targets, 0)
    for start in range(0, targets.shape[1], _SOLVER_BATCH_SIZE):
        weights, batch_targets = (
            matrix[:, start : start + _SOLVER_BATCH_SIZE]
            for matrix in (solution, targets)
        )
        for theme in list(range(len(gram))) * _COORDINATE_DESCENT_SWEEPS:
            step = (batch_targets[theme] - gram[theme] @ weights) / (
                gram[theme, theme] + _RIDGE_PENALTY
            )
            weights[theme] = np.maximum(weights[theme] + step, 0)
    return solution


def _solve_nnls_batches(
    gram: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply :func:`_solve_nnls` to batches with a key column and one target column per theme."""
    for batch in batches:
        key, *targets = batch.columns
        weights = _solve_nnls(gram, np.array([column.to_numpy() for column in targets]))
        yield pa.record_batch([key, *weights], names=batch.schema.names)


class _TfidfBlock:
    """One block of the TF-IDF matrix, with each non-empty post L2-normalised."""

    def __init__(self, bags: pa.Table, words: pa.Table, theme_cols: list[str]) -> None:
        self.bags = bags
        self.words = words.sort_by("slot")
        self.themes = theme_cols
        self.copies = bags["copies"].to_numpy()
        self.has_seq = bags["seq"].is_valid().to_numpy()
        index_lists = bags["slots"].combine_chunks()
        word_indices = index_lists.flatten().to_numpy()
        post_indices = np.repeat(
            np.arange(len(bags)), index_lists.value_lengths().to_numpy()
        )
        run_starts = np.flatnonzero(
            np.diff(post_indices * len(words) + word_indices, prepend=-1)
        )
        self.post = post_indices[run_starts]
        self.slot = word_indices[run_starts].astype(np.int64)
        term_counts = np.diff(run_starts, append=len(word_indices))
        tfidf = (1 + np.log(term_counts)) * self.words["rarity"].to_numpy()[self.slot]
        self.weight = tfidf / np.sqrt(np.bincount(self.post, tfidf * tfidf))[self.post]

    def fit_posts(self, gram: np.ndarray) -> np.ndarray:
        """Solve for the post weights (themes by posts), holding the word weights fixed."""
        word_weights = (
            self.words[theme].to_numpy()[self.slot] for theme in self.themes
        )
        targets = [
            np.bincount(self.post, self.weight * w, len(self.bags))
            for w in word_weights
        ]
        return _solve_nnls(gram, np.array(targets, float))

    def word_targets(self, weights: np.ndarray) -> np.ndarray:
        """Return the NNLS targets (themes by words): post ``weights`` times the TF-IDF block."""
        post_weights = (w[self.post] for w in weights * self.has_seq)
        targets = [
            np.bincount(self.slot, self.weight * w, len(self.words))
            for w in post_weights
        ]
        return np.array(targets, float)


def _compute_partial_sums(gram: np.ndarray | None, block: _TfidfBlock) -> pa.Table:
    """Compute a block's partial sums for the word targets and the posts' Gram matrix.

    Rows are keyed by ``word`` and ``gram_row`` respectively. On the first iteration there is no
    word ``gram`` yet, so each post is initialised to its randomly assigned theme.
    """
    k, n_words = len(block.themes), len(block.words)
    if gram is None:
        weights = np.eye(k)[:, block.bags["dealt"].to_numpy()] * block.copies
        post_gram = np.diag(weights.sum(axis=1))
    else:
        weights = block.fit_posts(gram)
        post_gram = weights @ weights.T
    words = block.words["word"]
    keys = {
        "word": pa.chunked_array([*words.chunks, pa.nulls(k, words.type)]),
        "gram_row": pa.chunked_array(
            [pa.nulls(n_words, pa.int64()), pa.array(range(k))]
        ),
    }
    sums = np.hstack([block.word_targets(weights), post_gram])
    return pa.table(keys | dict(zip(block.themes, sums)))


def _compute_post_weights(gram: np.ndarray, block: _TfidfBlock) -> pa.Table:
    """Return ``seq`` and one weight per theme for each of the block's original input rows."""
    weights = block.fit_posts(gram) * block.has_seq
    posts = pa.table([block.bags["seq"], *weights], names=["seq", *block.themes])
    return posts.take(np.repeat(np.arange(len(posts)), block.copies))


@dataclass(frozen=True)
class _Matrix:
    """A block-partitioned document-term matrix.

    ``bags`` holds each post's word indices. ``words`` holds each block's vocabulary, with the word
    index (``slot``) and inverse document frequency (``rarity``).
    """

    bags: DataFrame
    words: DataFrame
    n_blocks: int
    themes: list[str]

    @classmethod
    def of(cls, posts: DataFrame, k: int, seed: int) -> "_Matrix":
        spark = posts.sparkSession
        n_posts, n_bytes = posts.agg(
            F.count("*"), total(F.octet_length("text"))
        ).first()
        parallelism = min(
            get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        n_blocks = max(parallelism, (n_bytes + 8 * k * n_posts) // _BLOCK_BYTES + 1)
        block = F.pmod(F.xxhash64("seq"), F.lit(n_blocks)).alias("block")
        initial_theme = random_int("seq", seed, 0, k - 1).alias("dealt")
        packed = stage(
            posts.select(block, "seq", "text")
            .repartition(n_blocks, "block")
            .select("block", "seq", initial_theme, extract_words("text").alias("words"))
            .groupBy("block")
            .applyInArrow(
                _pack_block, f"seq {dict(posts.dtypes)['seq']}, {_PACKED_BLOCK_SCHEMA}"
            )
        )
        bags = packed.filter("word is null").select(
            "block", "seq", "dealt", "copies", "slots"
        )
        words = packed.filter("word is not null")
        idf = words.groupBy("word").agg(
            F.log((n_posts + 1) / F.sum("n_posts")).alias("rarity")
        )
        words = stage(
            skew_aware_join(words.select("block", "slot", "word"), idf, "word")
        )
        return cls(bags, words, n_blocks, [f"theme_{theme}" for theme in range(k)])

    def apply(
        self,
        func: Callable[[_TfidfBlock], pa.Table],
        key_schema: str,
        word_factor: _Factor | None,
    ) -> DataFrame:
        """Apply ``func`` to each block, joining in the weights from ``word_factor`` if given.

        The output schema is ``key_schema`` followed by one column per theme.
        """
        theme_cols = self.themes

        def process_block(bags: pa.Table, words: pa.Table) -> pa.Table:
            return func(_TfidfBlock(bags, words, theme_cols))

        inputs = self.bags, (
            self.words.join(word_factor.rows, "word") if word_factor else self.words
        )
        bags, words = (
            df.repartition(self.n_blocks, "block").groupBy("block") for df in inputs
        )
        schema = ", ".join([key_schema, *(f"{theme} double" for theme in theme_cols)])
        return bags.cogroup(words).applyInArrow(process_block, schema)


def _run_als_iteration(matrix: _Matrix, word_factor: _Factor | None) -> _Factor:
    """Fit the post weights to ``word_factor``, if given, then solve for a new word factor."""
    sums = stage(
        matrix.apply(
            partial(_compute_partial_sums, word_factor and word_factor.gram),
            "word string, gram_row long",
            word_factor,
        )
        .groupBy("word", "gram_row")
        .agg(*(F.sum(theme).alias(theme) for theme in matrix.themes))
    )
    gram_rows = sums.filter("word is null").drop("word").collect()
    gram = np.array([row[1:] for row in sorted(gram_rows)])
    targets = sums.filter("word is not null").drop("gram_row")
    return _Factor.stored(
        targets.mapInArrow(partial(_solve_nnls_batches, gram), targets.schema)
    )


def _get_top_words(word_factor: _Factor) -> list[list[str]]:
    weights = word_factor.rows.select(
        "word", F.posexplode(F.array(word_factor.themes)).alias("theme", "w")
    )
    ranked = top_k(
        weights.filter("w > 0"), ["theme"], [F.desc("w"), "word"], N_TOP_WORDS
    )
    max_weight = F.max("w").over(Window.partitionBy("theme"))
    filtered = ranked.withColumn("share", F.col("w") / max_weight).filter(
        F.col("share") >= _MIN_WEIGHT_FRACTION
    )
    top_words: list[list[str]] = [[] for _ in word_factor.themes]
    for row in sorted(filtered.collect(), key=lambda row: row.rank):
        top_words[row.theme].append(row.word)
    return top_words


def _theme_proportions(word_factor: _Factor) -> Column:
    """Return a post's theme contributions normalised to sum to 1, or null if all are zero."""
    norms = np.sqrt(word_factor.gram.diagonal()).tolist()
    contributions = [
        F.col(theme) * norm for theme, norm in zip(word_factor.themes, norms)
    ]
    total_contribution = sum(contributions)
    return F.when(
        total_contribution > 0, F.array([x / total_contribution for x in contributions])
    )


def discover_themes(
    posts: DataFrame, k: int = 10, passes: int = 6, seed: int = 42
) -> Themes:
    """Fit ``k`` themes with ``passes`` ALS iterations over all posts and the full vocabulary.

    Common words are down-weighted but never dropped. A post with no weight on any theme gets a
    uniform distribution.
    """
    uniform_distribution = F.array_repeat(F.lit(1 / k), k)
    matrix = _Matrix.of(posts, k, seed)
    if matrix.words.isEmpty():
        return Themes(
            [[] for _ in range(k)],
            posts.select("seq", uniform_distribution.alias("mix")),
        )

    word_factor = None
    for _ in range(passes):
        word_factor = _run_als_iteration(matrix, word_factor)
    key_schema = matrix.bags.select("seq").schema.toDDL()
    post_weights = matrix.apply(
        partial(_compute_post_weights, word_factor.gram), key_schema, word_factor
    )
    return Themes(
        _get_top_words(word_factor),
        post_weights.select(
            "seq",
            F.coalesce(_theme_proportions(word_factor), uniform_distribution).alias(
                "mix"
            ),
        ),
    )
