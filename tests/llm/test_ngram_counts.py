from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from tagstream.llm import ngram_counts
from tagstream.llm.arrays import list_array
from tagstream.llm.corpus import map_texts
from tagstream.llm.ngram_counts import count_ngrams, ranges_per_hop
from tests.llm.corpora import collect_by_id, documents, generate_text

TEXTS = [f"in every text {generate_text(n, 40, vocabulary=30)}" for n in range(64)]


def bigrams(text):
    tokens = [None, *text.split(), ""]
    return list(zip(tokens, tokens[1:]))


@pytest.mark.parametrize("n_buckets", [1, 4096, 4097, 2**24, 2**24 + 1, 10**9])
def test_hops_respect_fan_out_limit(n_buckets):
    hops = ranges_per_hop(n_buckets, 4096)
    assert hops[-1] == n_buckets and (len(hops) == 1) == (n_buckets <= 4096)
    assert all(
        n_ranges <= 4096 * prev_n_ranges
        for prev_n_ranges, n_ranges in zip([1, *hops], hops)
    )


@pytest.mark.parametrize("fan_out", [4, 100], ids=["two relays", "no relay"])
def test_counts_match_brute_force(spark, fan_out):
    def get_document_counts(block, ngrams):
        *_, highest_order = ngrams
        return {
            "id": block.docs.field("id"),
            "counts": list_array(block.bounds, highest_order.counts),
        }

    docs = documents(spark, TEXTS).repartition(8)
    corpus = count_ngrams(
        docs, F.col("doc_id") >= 9, 2, bucket_tokens=50, fan_out=fan_out
    )
    train_counts = Counter(bigram for text in TEXTS[9:] for bigram in bigrams(text))
    assert collect_by_id(
        corpus.map_blocks(get_document_counts, "id long, counts array<long>"), "counts"
    ) == {
        doc_id: ([train_counts[bigram] for bigram in bigrams(text)],)
        for doc_id, text in enumerate(TEXTS)
    }
    assert corpus.totals.n_types == len({token for _, token in train_counts})


def test_token_in_every_block_does_not_cause_group_skew(spark, monkeypatch):
    max_group_sizes = []
    original_grouped = ngram_counts._grouped

    def record_max_group_size(df, key):
        max_group_sizes.append(df.groupBy(key).count().agg(F.max("count")).first()[0])
        return original_grouped(df, key)

    monkeypatch.setattr(ngram_counts, "_grouped", record_max_group_size)
    monkeypatch.setattr(ngram_counts, "map_texts", partial(map_texts, slice_bytes=1))
    corpus = count_ngrams(
        documents(spark, TEXTS), F.lit(True), 1, bucket_tokens=44, fan_out=8
    )
    assert corpus.blocks.count() == 64 and max(max_group_sizes) <= 16
