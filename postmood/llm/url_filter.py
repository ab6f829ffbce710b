"""URL filter: host and path rules first, a character language-model ratio for the rest.

URLs that the rules accept or reject train one variable-order Markov model each.
A URL that no rule fits is judged by the difference of its log-likelihoods under
the two models, divided by its length, against a threshold set on URLs held back
from training.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.common import chosen_by_hash
from postmood.operators.materialize import checkpointed

ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
UPPER = {ord("A") + i: ord("a") + i for i in range(26)}
#: Judged URLs of each kind that the models learn from, at most.
SAMPLE = 20_000
ORDER = 5


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, and for paths that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def address(url: str | None) -> tuple[str, str]:
    """Lower-case host and path of a URL; both are empty without a scheme."""
    found = ADDRESS.search(url or "")
    return (found[1].translate(UPPER), found[2]) if found else ("", "")


def rule_for(rules: dict[str, list[Rule]], host: str, path: str) -> Rule | None:
    """The longest rule that fits; ``rules`` holds them by host."""
    fitting, at = [], 0
    while True:
        fitting += [rule for rule in rules.get(host[at:], ()) if path.startswith(rule.path)]
        if not (at := host.find(".", at) + 1):
            return max(fitting, key=lambda rule: len(rule.name), default=None)


def by_host(rules: Iterable[Rule]) -> dict[str, list[Rule]]:
    found: dict[str, list[Rule]] = defaultdict(list)
    for rule in rules:
        found[rule.host].append(rule)
    return dict(found)


class CharacterModel:
    """Markov model of characters that blends all orders up to ``order`` (Witten-Bell smoothing)."""

    def __init__(self, urls: Iterable[str], order: int = ORDER) -> None:
        self.order = order
        self.seen: dict[str, int] = defaultdict(int)  # context and next character
        self.total: dict[str, int] = defaultdict(int)
        self.kinds: dict[str, int] = defaultdict(int)
        for url in urls:
            padded = "\n" * order + url + "\n"
            for i in range(order, len(padded)):
                for n in range(order + 1):
                    context = padded[i - n:i]
                    self.kinds[context] += (gram := context + padded[i]) not in self.seen
                    self.seen[gram] += 1
                    self.total[context] += 1
        self.seen, self.total, self.kinds = dict(self.seen), dict(self.total), dict(self.kinds)

    def log_likelihood(self, url: str) -> float:
        padded, sum_ = "\n" * self.order + url + "\n", 0.0
        for i in range(self.order, len(padded)):
            p = 1 / 65_536
            for n in range(self.order + 1):
                context = padded[i - n:i]
                if not (total := self.total.get(context)):
                    break
                kinds = self.kinds[context]
                p = (self.seen.get(context + padded[i], 0) + kinds * p) / (total + kinds)
            sum_ += math.log(p)
        return sum_


@dataclass
class UrlModel:
    """Models of accepted and rejected URLs and the threshold between them."""

    accepted: CharacterModel
    rejected: CharacterModel
    threshold: float = 0.0

    def margin(self, url: str) -> float:
        """Log-likelihood ratio for each character, above 0 if it looks accepted."""
        return (self.accepted.log_likelihood(url) - self.rejected.log_likelihood(url)) / (len(url) + 1)


def learn_urls(accepted: list[str], rejected: list[str]) -> UrlModel:
    """Train on most URLs; set the threshold where the rest are told apart best."""
    part = lambda urls, held: [u for u in urls if (zlib.crc32(u.encode()) % 10 == 0) == held]
    model = UrlModel(CharacterModel(part(accepted, False)), CharacterModel(part(rejected, False)))
    good = sorted(model.margin(u) for u in part(accepted, True))
    bad = sorted(model.margin(u) for u in part(rejected, True))
    if good and bad:
        edges = sorted([*good, *bad])
        choices = [0.0, *((a + b) / 2 for a, b in zip(edges, edges[1:]))]
        wrong = lambda t: sum(x < t for x in good) / len(good) + sum(x >= t for x in bad) / len(bad)
        model.threshold = min(choices[::max(1, len(choices) // 200)], key=lambda t: (round(wrong(t), 6), abs(t)))
    return model


def judge_urls(pages: DataFrame, rules: list[Rule], sample: int = SAMPLE,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, fitting rule and verdict of every URL, with the model's margin.

    Returns one row per input row.  Null URLs and URLs without ``://`` have an
    empty host and path and no rule; the model judges them like any other text.
    About ``sample`` distinct URLs of each verdict, chosen by hash, train it.
    """
    known = by_host(rules)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(address(u), u or "") for u in batch["url"]]
            fit = [rule_for(known, *where) for where, _ in found]
            yield pd.DataFrame({"key": batch["key"], "url": [u for _, u in found],
                                "host": [w[0] for w, _ in found], "path": [w[1] for w, _ in found],
                                "rule": [r and r.name for r in fit], "verdict": [r and r.verdict for r in fit]})

    kind = pages.schema[key].dataType.simpleString()
    plain = pages.select(F.col(key).alias("key"), F.col(url).alias("url"))
    matched = plain.mapInPandas(match, f"key {kind}, url string, host string, path string, rule string, verdict string")
    ruled = checkpointed(matched.where("verdict is not null").select("verdict", "url").distinct())
    examples = {verdict: sorted(row.url for row in chosen_by_hash(ruled.where(F.col("verdict") == verdict), sample, "url").collect())
                for verdict in ("allow", "block")}
    model = pages.sparkSession.sparkContext.broadcast(learn_urls(examples["allow"], examples["block"]))

    @F.pandas_udf("double")
    def margin(urls: pd.Series) -> pd.Series:
        return pd.Series([model.value.margin(u) - model.value.threshold for u in urls], dtype="float64")

    return (matched.withColumn("margin", margin.asNondeterministic()("url"))
            .select(F.col("key").alias(key), "host", "path", "rule",
                    F.coalesce("verdict", F.when(F.col("margin") >= 0, "allow").otherwise("block")).alias("verdict"),
                    "margin"))
