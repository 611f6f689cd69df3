"""Personal data in texts: verified formats, and look-alikes chosen by boosted trees.

Everything runs as DataFrame expressions. Four formats are found by pattern and verified:
e-mail and IP addresses, card numbers (Luhn) and phone numbers. High-recall generators also
propose every longer number and every long token. Boosted trees choose among those that were
not verified, such as a card number with a wrong digit or a password, by format and context.
They learn from labelled texts, with a threshold per generator for a wanted precision.

``span_model`` fits them to texts that it makes up, always the same, so that a text gets the
same spans in every table; ``learn_spans`` fits them to labelled texts of one's own. The
features of a proposal are a few yes-or-no questions. The driver therefore gets one row per
combination of answers, however many the texts, and the trees come back to Spark as the
combinations that they accept.
"""

from __future__ import annotations

import random
import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Possessive runs, and a start only where a run starts, keep long runs linear.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "number": r"(?<![A-Za-z0-9_])[0-9](?:[\x20.()-]{0,2}[0-9]){7,}+(?![A-Za-z_])",
    "secret": r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}+",
}
OCTET = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
CONTEXT_CHARS = 24
KINDS = [*BASE_PATTERNS, *GENERATORS]


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


VERIFIED: dict[str, Callable[[Column], Column]] = {
    "email": lambda v: F.lit(True),
    "ip": lambda v: v.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
    "card": lambda v: F.length(digits(v)).between(13, 19) & F.call_function("luhn_check", digits(v)),
    "phone": lambda v: F.length(digits(v)).between(9, 15),
}

#: Questions about a proposal (value, text before it); their answers are the trees' features.
QUESTIONS: list[Callable[[Column, Column], Column]] = [
    lambda v, before: F.length(digits(v)) >= 9,
    lambda v, before: F.length(digits(v)) >= 13,
    lambda v, before: F.length(digits(v)) > 16,
    lambda v, before: F.length(digits(v)) > 19,
    # Grouped like a phone number or a card number.
    lambda v, before: v.rlike(r"^(?:[0-9]{3}[). -]{1,2}[0-9]{3}[ .-][0-9]{4}|(?:[0-9]{4}[ -]){3}[0-9]{1,4})$"),
    lambda v, before: v.rlike(r"^(?:19|20)[0-9]{2}[-. ]?[01][0-9]"),
    lambda v, before: v.rlike("[A-Za-z]") & v.rlike("[0-9]"),
    lambda v, before: v.rlike("^[0-9a-f]+$"),
    lambda v, before: v.rlike("[A-Za-z]{3,}_[A-Za-z]{3,}"),
    lambda v, before: before.rlike(r"[+(]$"),
    lambda v, before: before.rlike(r"(?i)(?:token|key|secret|password|auth)\w*\W{0,4}$"),
    lambda v, before: before.rlike(r"(?i)(?:tel|phone|fax|call|card|visa|account)\w*\W{0,4}(?:(?:no|nr|number)\W{1,4})?$"),
]


def _verified(kind: str) -> Callable[[Column], Column]:
    return lambda span: VERIFIED[kind](span["value"])


def spans_of(parts: Column, found: Column, kind: str) -> Column:
    """Spans of all matches, from the texts between them and the matches themselves.

    A span has its kind, start and end in code points, the match and the text just before.
    """
    pairs = F.arrays_zip(parts.alias("part"), found.alias("value"))
    kept = F.filter(pairs, lambda p: p["value"].isNotNull())
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def add(done: Column, p: Column) -> Column:
        start = done["at"] + F.length(p["part"])
        end = start + F.length(p["value"])
        span = F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), p["value"].alias("value"), F.right(p["part"], F.lit(CONTEXT_CHARS)).alias("before")
        )
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    return F.aggregate(kept, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])


def with_proposals(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``__base``, the verified spans, and ``__proposed``, those of the generators that overlap
    none of them, each with its ``answers`` as bits."""
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    patterns = BASE_PATTERNS | GENERATORS
    nothing = F.array().cast("array<string>")
    # Most texts hold neither a digit nor an at sign, and are read no further.
    guard = {kind: text.rlike("[0-9]") for kind in patterns} | {"email": F.contains(text, F.lit("@"))}
    found = docs.withColumns({f"__found_{k}": F.when(guard[k], F.regexp_extract_all(text, F.lit(p), F.lit(0))).otherwise(nothing) for k, p in patterns.items()})
    split = found.withColumns({f"__parts_{k}": F.when(F.size(f"__found_{k}") > 0, F.split(text, p, -1)).otherwise(nothing) for k, p in patterns.items()})
    spans = split.withColumns({f"__spans_{k}": spans_of(F.col(f"__parts_{k}"), F.col(f"__found_{k}"), k) for k in patterns})
    checked = [F.filter(f"__spans_{k}", _verified(k)) for k in BASE_PATTERNS]
    based = spans.withColumn("__base", F.concat(*checked))

    def asked(span: Column) -> Column:
        bits = sum(((q(span["value"], span["before"])).cast("int") * (1 << i) for i, q in enumerate(QUESTIONS)), F.lit(0))
        sure = F.exists("__base", lambda b: (b["start"] < span["end"]) & (b["end"] > span["start"]))
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), bits.alias("answers"), sure.alias("sure"))

    proposed = F.concat(*[F.transform(f"__spans_{k}", asked) for k in GENERATORS])
    return based.withColumn("__proposed", proposed).drop(*[f"__{a}_{k}" for a in ("found", "parts", "spans") for k in patterns])


@dataclass(frozen=True)
class SpanModel:
    """For each generator, ``1`` or ``0`` by combination of answers: personal data or not."""

    accepted: dict[str, str]


def boosted_scores(answers: np.ndarray, personal: np.ndarray, counts: np.ndarray, rounds: int = 40, rate: float = 0.3) -> np.ndarray:
    """Probability for each combination of answers, from boosted trees of depth two.

    Each round fits a tree to the gradient of the logistic loss: the split of all, and then of
    each side, that lowers the loss most, with Newton steps in the leaves.
    """
    features = len(QUESTIONS)
    every = (np.arange(1 << features)[:, None] >> np.arange(features)) & 1 == 1
    seen, total = every[answers], np.zeros(1 << features)

    def gain(g: np.ndarray, h: np.ndarray) -> float:
        return g.sum() ** 2 / (h.sum() + 1.0)

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-total[answers]))
        g, h = personal - counts * p, counts * p * (1 - p)
        leaves = [(np.ones(len(answers), bool), np.ones(1 << features, bool))]
        for _ in range(2):
            parted = []
            for rows, combos in leaves:
                best = max(range(features), key=lambda f: gain(g[rows & seen[:, f]], h[rows & seen[:, f]]) + gain(g[rows & ~seen[:, f]], h[rows & ~seen[:, f]]))
                parted += [(rows & seen[:, best], combos & every[:, best]), (rows & ~seen[:, best], combos & ~every[:, best])]
            leaves = parted
        for rows, combos in leaves:
            total[combos] += rate * g[rows].sum() / (h[rows].sum() + 1.0)
    return 1 / (1 + np.exp(-total))


def made_up_texts(spark: SparkSession, rows: int = 12_000, seed: int = 0) -> DataFrame:
    """(text, personal): short invented texts, each with one number or token, and whether it is
    personal data. The same ``rows`` and ``seed`` give the same texts."""
    rng = random.Random(seed)
    pick = rng.choice

    def text_of(n: int, characters: str) -> str:
        return "".join(rng.choices(characters, k=n))

    def number(n: int) -> str:
        return text_of(n, string.digits)

    def token(n: int) -> str:
        return text_of(n, string.ascii_letters + string.digits)

    def phone() -> str:
        a, b, c = number(3), number(3), number(4)
        return pick([f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"{a} {b} {c}", f"{a}.{b}.{c}"])

    def card() -> str:
        return pick(" -").join(number(4) for _ in range(4))

    def secret() -> str:
        return pick([text_of(pick([32, 40]), "0123456789abcdef"), token(rng.randint(20, 43)), "sk_" + token(28)])

    def words(n: int) -> list[str]:
        return rng.choices(["river", "account", "order", "parse", "stone", "token", "update", "window", "column", "status"], k=n)

    def day() -> str:
        return f"{rng.randint(1950, 2040)}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"

    to_call, to_pay = ["phone ", "Tel: ", "call ", "fax no. ", "telephone: "], ["card ", "Visa ", "account no. ", "card number: ", "account: "]
    named = ['token = "', "api_key: ", "password=", "secret: ", "auth_token=", "key = '"]
    counted = ["order ", "invoice no. ", "item ", "part ", "see ", "total ", "id "]
    makers = [
        (True, lambda: pick(to_call) + pick([phone(), number(10)])),
        (True, lambda: pick(["reach us on ", "or ", "at "]) + phone()),
        (True, lambda: pick(to_pay) + pick([card(), number(16)])),
        (True, lambda: pick(["pay ", "charged to ", "from "]) + card()),
        (True, lambda: pick(named) + secret()),
        (True, lambda: pick(["use ", "log in with ", "it is "]) + token(32)),
        (False, lambda: pick(counted) + number(rng.randint(8, 30))),
        (False, lambda: pick(["on ", "since ", "log "]) + f"{day()} {number(2)}"),
        (False, lambda: f"ISBN 978-{number(1)}-{number(2)}-{number(6)}-{number(1)}"),
        (False, lambda: "values " + " ".join(number(2) for _ in range(10))),
        (False, lambda: pick(["in ", "call ", "the function ", "key "]) + "_".join([*words(4), "value"])),
        (False, lambda: pick(["file ", "see ", "image "]) + "_".join([*words(3), day().replace("-", "")])),
        (False, lambda: pick(["commit ", "sha256 ", "digest "]) + text_of(pick([40, 64]), "0123456789abcdef")),
        (False, lambda: "a " + "".join(words(4)) + "like"),
    ]
    # Texts without any digit are never searched, so each ends in one.
    made = [f"{int(personal)}{text()}, 7" for personal, text in rng.choices(makers, k=rows)]
    lines = spark.range(1).select(F.explode(F.split(F.lit("\n".join(made)), "\n")).alias("line"))
    return lines.select(F.expr("substring(line, 2)").alias("text"), F.startswith("line", F.lit("1")).alias("personal"))


def learn_spans(texts: DataFrame, text_col: str = "text", label_col: str = "personal", precision: float = 0.9, least: int = 20) -> SpanModel:
    """Fit trees to texts whose label says whether the numbers and tokens in them are personal data.

    Combinations of answers are accepted from the highest score down, as long as at least
    ``precision`` of those at each score are personal data; scores with under ``least`` proposals
    are judged together with the next. Verified spans take no part. NULL labels count as false.
    Without any texts nothing is accepted.
    """
    label = F.coalesce(F.col(f"`{label_col}`").cast("boolean"), F.lit(False)).alias("__label")
    proposals = with_proposals(texts.select(F.col(f"`{text_col}`"), label), text_col).select("__label", F.inline("__proposed")).where("NOT sure")
    table = proposals.groupBy("kind", "answers").agg(F.count("*").alias("n"), F.count_if("__label").alias("personal")).collect()
    accepted = {}
    for kind in GENERATORS:
        rows = sorted((r["answers"], r["personal"], r["n"]) for r in table if r["kind"] == kind)
        answers, personal, counts = (np.array(c, dtype=np.int64) for c in zip(*rows, strict=True)) if rows else [np.zeros(0, np.int64)] * 3
        scores = boosted_scores(answers, personal, counts).round(6)
        threshold, right, shown = np.inf, 0, 0
        for score in np.unique(scores[answers])[::-1]:
            level = scores[answers] == score
            right, shown = right + personal[level].sum(), shown + counts[level].sum()
            if shown >= least:
                if right < precision * shown:
                    break
                threshold, right, shown = score, 0, 0
        accepted[kind] = "".join("1" if score >= threshold else "0" for score in scores)
    return SpanModel(accepted)


def span_model(spark: SparkSession) -> SpanModel:
    """The model fitted to ``made_up_texts``; it is the same in every session."""
    return learn_spans(made_up_texts(spark))


def find_spans(docs: DataFrame, model: SpanModel, text_col: str = "text", name: str = "pii") -> DataFrame:
    """Add column ``name``: the spans (kind, start, end) of personal data in each text.

    Verified spans come first, by kind and start; they may overlap each other. Added spans
    overlap none of them. Positions are code points, the end exclusive. NULL and empty texts
    have no spans. All other columns and rows are kept as they are.
    """

    def likely(kind: str) -> Callable[[Column], Column]:
        accepted = F.lit(model.accepted[kind])
        return lambda s: (s["kind"] == kind) & ~s["sure"] & (F.substring(accepted, s["answers"] + 1, F.lit(1)) == "1")

    def plain(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    spans = F.concat(plain(F.col("__base")), *[plain(F.filter("__proposed", likely(kind))) for kind in GENERATORS])
    return with_proposals(docs, text_col).withColumn(name, spans).drop("__base", "__proposed")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def add(done: Column, s: Column) -> Column:
        new = F.array(F.substring(text, done["at"] + 1, s["start"] - done["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        parts = F.when(s["start"] >= done["at"], F.concat(done["parts"], new)).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    def rest(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, add, rest)).otherwise(text)
