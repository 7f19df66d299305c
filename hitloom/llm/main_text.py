"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Words have positive scores and tags negative scores, and a single pass finds the token span with the
highest sum. A logistic regression model, fitted to labelled pages, estimates the probability that
each token is inside the main text: a word adds ``-log P(outside)`` and a tag subtracts
``-log P(inside)``. The names of a word's enclosing elements are only model features, so no single
name determines the result.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from math import exp, log, log1p

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, xxhash64

from hitloom.llm.documents import to_valid_utf8
from hitloom.llm.markup import (
    NameFeatures,
    TokenKind,
    Token,
    iter_text_blocks,
    tokenize_html,
)
from hitloom.llm.runtime import Batches, ColumnDict, map_batches
from hitloom.llm.texts import iter_text_slices

Weights = dict[str, float]
"""Each feature's contribution to the log-odds that a token is inside the main text."""

_SLICE_BYTES = 4 << 20

# Prior log-odds by position relative to the title, with one value per TokenKind in enum order.
_PRIOR_KIND_WEIGHTS = {
    "under title": (5.0, 3.5, 2.5, -2.5, 5.0, 1.0, 4.5, 2.0),
    "away from title": (-1.0, -2.0, -3.0, -4.0, -0.5, -3.0, -1.0, -3.5),
    "without title": (0.5, 0.5, -0.5, -3.0, 2.0, -1.0, 1.5, -1.5),
}
# Additional log-odds for words, from the tag, class, id and role names of enclosing elements.
_PRIOR_NAME_WEIGHTS = {
    1.5: "<titled-article> article content entry main post story",
    -3.0: """side search notice alert legal dialog discussion responses reply replies header rail
        foot popular teaser disclaimer widget login share sharing social""",
    -12.0: """<header> <footer> <nav> <aside> <menu> <form> <dialog> <nested-article> nav navbar
        navigation menu menubar topbar toolbar breadcrumb breadcrumbs pager pagination masthead
        banner footer contentinfo copyright sidebar aside complementary related recommended trending
        ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo cookie
        cookies consent gdpr popup modal overlay newsletter subscribe signup comment comments
        respond""",
}
PRIOR_WEIGHTS: Weights = {
    **{
        f"{kind.name} {region}": logits[kind]
        for region, logits in _PRIOR_KIND_WEIGHTS.items()
        for kind in TokenKind
    },
    **{
        name: logit
        for logit, names in _PRIOR_NAME_WEIGHTS.items()
        for name in names.split()
    },
}
"""Default weights for features unseen in training. Each has a prior strength of about 200 tokens."""

_PRIOR_TOKENS = 200
_FIT_ITERATIONS = 400
_INSET_RATIO = 100


def label_by_markup(pages: DataFrame, sample_size: int = 2000) -> DataFrame:
    """Build training data (``html``, ``content``) from pages whose markup identifies the main text.

    At most ``sample_size`` distinct pages are sampled by a hash of their ``html``. A page is
    labelled if a single ``<article>`` contains most of its paragraph text and no part of that
    article has a class or id, which could mark either an advert or a section. Labelling does not
    depend on token scores.
    """
    hashed = pages.select(to_valid_utf8("html").alias("text")).withColumn(
        "draw", xxhash64("text")
    )
    lowest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(sample_size)
    sampled = hashed.where(
        col("draw") <= lit(lowest_hashes.agg(F.max("draw")).first()[0])
    ).distinct()

    def label_partition(batches: Batches) -> Iterator[ColumnDict]:
        for _, texts in iter_text_slices(batches, _SLICE_BYTES):
            yield {
                "html": texts,
                "content": [
                    _extract_marked_article(html) for html in texts.to_pylist()
                ],
            }

    return map_batches(sampled, label_partition, "html string, content string").dropna()


def fit_token_scores(labelled: DataFrame, max_contexts: int = 50_000) -> Weights:
    """Fit feature weights to pages whose ``content`` holds the main text, one block per line.

    Executors count tokens by feature set and label, and the model is fitted to the ``max_contexts``
    most frequent combinations, starting from ``PRIOR_WEIGHTS``. Rows with a null are ignored, and
    empty input returns the prior weights.
    """

    def count_tokens(batches: Batches) -> Iterator[ColumnDict]:
        for batch in batches:
            counts = Counter()
            for html, content in zip(batch["html"], batch["content"], strict=True):
                for token, is_inside in _label_tokens(html.as_py(), content.as_py()):
                    counts[token.features, is_inside] += token.size
            records = [
                (list(feature_set), label, count)
                for (feature_set, label), count in counts.items()
            ]
            if records:
                features, labels, token_counts = zip(*records, strict=True)
                yield {"features": features, "inside": labels, "tokens": token_counts}

    valid_df = labelled.select(
        *(to_valid_utf8(name).alias(name) for name in ("html", "content"))
    ).dropna()
    schema = "features array<struct<name: string, value: double>>, inside boolean, tokens long"
    totals = (
        map_batches(valid_df, count_tokens, schema)
        .groupBy("features", "inside")
        .sum("tokens")
    )
    top_contexts = totals.orderBy(desc("sum(tokens)"), "features", "inside").limit(
        max_contexts
    )
    return PRIOR_WEIGHTS | _fit_logistic_regression(top_contexts.collect())


def extract_main_text(
    pages: DataFrame,
    weights: Weights,
    passthrough_cols: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Return ``passthrough_cols`` and the main ``text`` extracted from each row's full ``html``.

    The text consists of the blocks in the highest-scoring span, one per line, with HTML entities
    decoded and whitespace collapsed. A block within the span, such as an advert or a form, is
    dropped if its combined name features make it 100 times less likely than the span's best words.

    Null, empty and boilerplate-only pages produce empty text, and malformed HTML is parsed on a
    best-effort basis. Ties go to the first span. Duplicate rows and null ids get no special
    handling, and other columns are ignored.
    """

    def extract_partition(batches: Batches) -> Iterator[ColumnDict]:
        scorer = TokenScorer(weights)
        for batch, htmls in iter_text_slices(batches, _SLICE_BYTES):
            texts = [scorer.main_text(html) for html in htmls.to_pylist()]
            yield {name: batch[name] for name in passthrough_cols} | {"text": texts}

    input_df = pages.select(*passthrough_cols, to_valid_utf8("html").alias("text"))
    return map_batches(input_df, extract_partition, input_df.schema.toDDL())


class TokenScorer:
    """Scores tokens with fixed weights, caching the log-odds of recently seen feature sets."""

    def __init__(self, weights: Weights) -> None:
        @lru_cache(maxsize=1 << 14)
        def compute_log_odds(features: NameFeatures) -> float:
            return sum(weights.get(name, 0) * value for name, value in features)

        self._odds = compute_log_odds

    def score(self, token: Token) -> float:
        """Return the token's score, which is positive for words and negative for tags."""
        log_odds = self._odds(token.features)
        softplus_term = log1p(exp(-abs(log_odds)))
        return (
            (max(log_odds, 0) + softplus_term) * token.size
            if token.text
            else min(log_odds, 0) - softplus_term
        )

    def main_text(self, html: str) -> str:
        """Return the text blocks of the page's highest-scoring span, one per line."""
        tokens = tokenize_html(html)
        scores = list(map(self.score, tokens))
        span = find_max_subarray(scores)
        if span.start == span.stop:
            return ""
        first_block = tokens[span.start].block
        last_block = tokens[span.stop - 1].block
        best_token = tokens[max(range(span.start, span.stop), key=scores.__getitem__)]
        min_log_odds = max(self._odds(best_token.element.clues), 0) - log(_INSET_RATIO)
        candidates = (
            token
            for token in tokens
            if token.text and first_block <= token.block <= last_block
        )
        content_tokens = [
            token
            for token in candidates
            if self._odds(token.element.clues) > min_log_odds
        ]
        return "\n".join(text for _, text in iter_text_blocks(content_tokens))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), empty if no score is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_span = slice(start, end)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = end, 0.0
    return best_span


def _fit_logistic_regression(contexts: list[tuple]) -> Weights:
    """Fit logistic regression with a Gaussian prior, using Newton steps on a diagonal Hessian bound."""
    if not contexts:
        return {}
    features, labels, token_counts = zip(*contexts, strict=True)
    entries = [
        (row, *feature)
        for row, row_features in enumerate(features)
        for feature in row_features
    ]
    rows, names, values = map(np.array, zip(*entries, strict=True))
    names, columns = np.unique(names, return_inverse=True)
    prior = np.array([PRIOR_WEIGHTS.get(name, 0.0) for name in names])
    weights = prior.copy()
    weighted_row_sums = np.bincount(rows, values) * token_counts
    for _ in range(_FIT_ITERATIONS):
        probs = np.exp(-np.logaddexp(0, -np.bincount(rows, weights[columns] * values)))
        gradient = np.bincount(
            columns, ((labels - probs) * token_counts)[rows] * values
        )
        hessian_bound = np.bincount(
            columns, (probs * (1 - probs) * weighted_row_sums)[rows] * values
        )
        step = (gradient - _PRIOR_TOKENS * (weights - prior)) / (
            hessian_bound + _PRIOR_TOKENS
        )
        weights += np.clip(step, -0.25, 0.25)
    return dict(zip(names.tolist(), weights.tolist(), strict=True))


def _extract_marked_article(html: str) -> str | None:
    text_tokens = [token for token in tokenize_html(html) if token.text]
    article_tokens = [
        token
        for token in text_tokens
        if token.element.article and not token.element.is_aside
    ]
    articles = {token.element.article for token in article_tokens}
    if (
        len(articles) != 1
        or len({token.element.clues for token in article_tokens if token.size}) != 1
    ):
        return None
    prose_tokens = [
        t
        for t in text_tokens
        if t.kind is TokenKind.PROSE_WORDS and not t.element.is_aside
    ]
    if sum(t.size if t.element.article else -t.size for t in prose_tokens) <= 0:
        return None
    return "\n".join(text for _, text in iter_text_blocks(article_tokens))


def _label_tokens(html: str, content: str) -> Iterator[tuple[Token, bool]]:
    """Label each token as inside or outside the main text.

    Words are inside if their block matches a line of ``content``. Tags are inside if they fall
    between the first and last matching blocks.
    """
    tokens = tokenize_html(html)
    content_lines = {" ".join(line.split()) for line in content.split("\n")}
    matched_blocks = {
        block_id for block_id, text in iter_text_blocks(tokens) if text in content_lines
    }
    block_range = range(
        min(matched_blocks, default=0) + 1, max(matched_blocks, default=0) + 1
    )
    return (
        (token, token.block in (matched_blocks if token.text else block_range))
        for token in tokens
    )
