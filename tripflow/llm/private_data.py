"""Find personal data and secrets: candidate spans scored by boosted trees.

Patterns propose spans; kinds are searched separately, so spans of different kinds may
overlap. Addresses, phone and card numbers that pass their own format checks are always
taken, and so are secrets, local phone numbers and identity numbers that their form or the
words before them tell. Other candidates (digit groups, key-like words) go to
gradient-boosted trees that look at a span's format and at the words before it, and are
taken if their score reaches the threshold of their kind.

The trees learn from what is told by form or words: that is an example of personal data, what
merely resembles it is not. They don't see the telling words and prefixes, so they learn what the
rest of such spans looks like and find others like them that nothing announces. The candidates of half of all documents fit the trees, a bounded number
of each kind and label, so rare kinds take part. Those of the other half set each kind's
threshold. The fitted trees become plain column expressions, so all documents are scored
inside their own rows without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.texts import bound, running, stored, text_of, whole_row
from tripflow.session import run_folder
from tripflow.sources.tables import read_table

#: Possessive groups keep the search linear and its stack flat, however long a run is.
#: A run of address characters or digits is entered at its start only; ``\G`` is where the
#: match before ended.
CHECKED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Wide patterns whose finds only count if the trees agree.
PROPOSED = {
    "number": r"(?<![\w.+(-])\(?[0-9]{3}\)?[\x20.-][0-9]{2,4}[\x20.-][0-9]{4}(?![\w-])",
    "secret": (
        r"(?i)(?<![a-z0-9_])(?:password|passwd|pwd|token|secret|api_?key)\x20?[=:]\x20?[\"']?[^\s\"']{6,}+"
        r"|(?<![A-Za-z0-9_/+-])(?=[A-Za-z_-]{0,40}+[0-9])[A-Za-z0-9_-]{16,}+"
    ),
}
KINDS = [*CHECKED, *PROPOSED]
#: Words near private data that don't tell it by themselves.
HINTS = r"(?i)(account|card|ssn|passport|mail|name|address|login|user|member|customer|reach|number)"
#: Characters before a span that are searched for hints.
CONTEXT = 24
#: Forms of known keys, of identity numbers, and of local phone numbers.
KEY = r"^(?i:password|passwd|pwd|token|secret|api_?key)|^(AKIA|ASIA)[0-9A-Z]{16}$|^gh[pousr]_|^sk-"
#: The part of a secret that tells it. The trees see only the rest.
TELLING = r"^(?i:password|passwd|pwd|token|secret|api_?key)\x20?[=:]\x20?[\"']?|^(?:AKIA|ASIA|gh[pousr]_|sk-)"
IDENTITY = r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$"
LOCAL_PHONE = r"^(?:\([2-9][0-9]{2}\)|[2-9][0-9]{2})[\x20.-][0-9]{3}[\x20.-][0-9]{4}$"
#: Words before a local phone number that tell it from other numbers of its form.
PHONE_WORDS = r"(?i)(?<![a-z])(?:phone|telephone|call|tel|fax|mobile|cell|contact|dial)(?![a-z])"
#: About how many candidates of each kind and label fit the trees, chosen by the hash of doc_id.
EXAMPLES = 2000
#: Share of right spans that a kind's threshold must reach on the held-out half.
PRECISION = 0.98
#: Kinds with fewer held-out candidates than this get the default threshold.
RARE, DEFAULT = 50, 0.5
#: A place after the end of any text.
NOWHERE = 2**31 - 1
#: Code points in a piece of a text that is cut at many places.
PIECE = 4096
SPAN = "struct<kind:string,start:int,end:int,found:string,before:string,checked:boolean>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    places = F.split(F.reverse(digits), "")
    value = lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int")))
    return F.aggregate(F.transform(F.filter(places, lambda d: d != ""), value), F.lit(0), lambda a, v: a + v) % 10 == 0


def _passes(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3
        return F.forall(F.split(found, r"\."), lambda p: part(p) & (F.when(part(p), p.cast("decimal(38,0)")).otherwise(999) <= 255))
    if kind == "card":
        return F.length(_digits(found)).between(16, 19) & _luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(8, 15)
    return F.lit(kind == "email")


def _placed(text: Column, found: Column, kind: str) -> Column:
    """The finds of a kind's pattern with their places, counted in code points.

    The texts between the finds, together with the finds, give each find's place.
    """

    def span(pair: Column, end: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), (end - F.length(pair["found"])).alias("start"), end.alias("end"), pair["found"].alias("found"),
            F.right(pair["gap"], F.lit(CONTEXT)).alias("before"), _passes(kind, pair["found"]).alias("checked"),
        )

    def spans(pairs: Column) -> Column:
        lengths = F.transform(pairs, lambda p: F.length(p["gap"]) + F.length(p["found"]))
        return F.zip_with(pairs, running(lengths, lambda a, b: a + b), span)

    gaps = F.slice(F.split(text, (CHECKED | PROPOSED)[kind], -1), F.lit(1), F.size(found))
    pairs = F.arrays_zip(gaps.alias("gap"), found.alias("found"))
    return F.when(F.size(found) > 0, bound(pairs, spans)).otherwise(F.array().cast(f"array<{SPAN}>"))


def candidate_spans(docs: DataFrame, row: Column) -> DataFrame:
    """``row`` and every candidate of every kind, in the order of :data:`KINDS`, then by place.

    Every pattern needs an @, a digit or an assignment, so most texts are only searched for these.
    """
    texts = docs.select(row.alias("row"), text_of().alias("body"))
    told = texts.select("*", F.col("body").contains("@").alias("at"), F.col("body").rlike("[0-9=:]").alias("digit"))
    search = lambda kind: F.when(F.col("at" if kind == "email" else "digit"), F.regexp_extract_all("body", F.lit((CHECKED | PROPOSED)[kind]), F.lit(0)))
    found = told.select("row", "body", *[F.coalesce(search(k), F.array().cast("array<string>")).alias(k) for k in KINDS])
    return found.select("row", F.concat(*[_placed(F.col("body"), F.col(k), k) for k in KINDS]).alias("candidates"))


def _told(span: Column) -> Column:
    """Whether a candidate's form, or the words before it, tell that it is private."""
    phone = span["found"].rlike(LOCAL_PHONE) & span["before"].rlike(PHONE_WORDS)
    number = (span["kind"] == "number") & (span["found"].rlike(IDENTITY) | phone)
    return span["checked"] | number | ((span["kind"] == "secret") & span["found"].rlike(KEY))


def _features(span: Column) -> list[Column]:
    """Format and context of a candidate, without the words and prefixes that its label comes from."""
    value = F.regexp_replace(span["found"], TELLING, "")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern))
    return [
        *[(span["kind"] == kind).cast("double") for kind in KINDS],
        F.length(value).cast("double"),
        *[count(p).cast("double") for p in ("[0-9]", "[A-Z]", "[a-z]", r"[\x20.()-]", "[0-9][A-Za-z]|[A-Za-z][0-9]", "[^A-Za-z0-9]")],
        span["before"].rlike(HINTS).cast("double"),
        F.regexp_count(span["before"], F.lit("[0-9]")).cast("double"),
    ]


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees as text, their weights, and the least score that each kind needs."""

    trees: tuple[str, ...] = ()
    weights: tuple[float, ...] = ()
    thresholds: tuple[tuple[str, float], ...] = ()

    def score(self, features: Column) -> Column:
        """Probability from 0 to 1 that a candidate is personal data."""
        total = F.lit(0.0)
        for weight, tree in zip(self.weights, self.trees, strict=True):
            lines = [x.strip() for x in tree.splitlines() if x.strip().startswith(("If", "Else", "Predict"))]
            total = total + F.lit(weight) * _tree_column(lines, features)
        return 1 / (1 + F.exp(-2 * total))

    def accepts(self, span: Column) -> Column:
        if not self.thresholds:
            return _told(span)
        least = F.coalesce(*[F.when(span["kind"] == kind, F.lit(t)) for kind, t in self.thresholds], F.lit(2.0))
        return _told(span) | (self.score(F.array(*_features(span))) >= least)


def _tree_column(lines: list[str], features: Column) -> Column:
    """The column that evaluates a printed decision tree; takes its lines off the list."""
    line = lines.pop(0)
    if line.startswith("Predict:"):
        return F.lit(float(line.split(":")[1]))
    _, _, number, _, bound = line.rstrip(")").replace("(", " ").split()[:5]
    low = _tree_column(lines, features)
    lines.pop(0)
    return F.when(F.get(features, F.lit(int(number))) <= float(bound), low).otherwise(_tree_column(lines, features))


def _labelled(docs: DataFrame) -> DataFrame:
    """The candidates of all documents, each with its label and features.

    Right: told by its form, or overlaps a span that passes its kind's check. Local phone
    numbers without a word that tells them may be either, so they have no label and are left
    out. Wrong: every other candidate.
    """
    spans = candidate_spans(docs, F.xxhash64("doc_id")).select(F.col("row").alias("h"), F.col("candidates").alias("spans"))
    # By start: how far checked spans up to a place reach, and where the next one begins.
    by_start = F.array_sort(F.transform("spans", lambda a: F.struct(a["start"].alias("start"), a.alias("span"))))
    reach = lambda held: running(F.transform(held, lambda a: F.when(a["span"]["checked"], a["span"]["end"]).otherwise(0)), F.greatest)
    begins = lambda held: F.transform(F.reverse(held), lambda a: F.when(a["span"]["checked"], a["start"]).otherwise(NOWHERE))
    coming = lambda held: F.reverse(running(begins(held), F.least, NOWHERE))
    placed = lambda held: F.arrays_zip(held.alias("of"), reach(held).alias("reach"), coming(held).alias("coming"))

    def labelled(place: Column) -> Column:
        a = place["of"]["span"]
        right = _told(a) | (place["reach"] > a["start"]) | (place["coming"] < a["end"])
        return F.struct(a.alias("span"), F.when(right, 1.0).when((a["kind"] != "number") | ~a["found"].rlike(LOCAL_PHONE), 0.0).alias("label"))

    told = F.transform(bound(by_start, placed), labelled)
    # The outer form keeps the optimizer from testing the array's size first, which would build it twice.
    rows = spans.select("h", F.explode_outer(told)).where("col.label is not null").select("h", "col.*")
    return rows.select("h", "label", "span.kind", *[f.alias(f"f{i}") for i, f in enumerate(_features(F.col("span")))])


def fit_spans(docs: DataFrame, examples: int = EXAMPLES, precision: float = PRECISION) -> SpanModel:
    """Fit the trees on about ``examples`` candidates of each kind and label, and the thresholds on half of ``docs``.

    Without examples of both right and wrong candidates there is no model: only spans
    that are told by their form are then taken.
    """
    rows = stored(_labelled(docs), run_folder(docs.sparkSession, "private-data"))
    half = F.pmod(F.shiftright("h", 7), F.lit(2)) == 0
    groups = rows.where(half).groupBy("kind", "label").count().collect()
    if len({g["label"] for g in groups}) < 2:
        return SpanModel()
    place = F.pmod(F.shiftright("h", 8), F.lit(1_000_000_000)) / 1e9
    chosen = [(F.col("kind") == g["kind"]) & (F.col("label") == g["label"]) & (place < examples / g["count"]) for g in groups]
    # Few and bounded rows: four partitions keep the many small steps of the fit short.
    sample = rows.where(half & reduce(or_, chosen)).repartition(4).persist()
    try:
        if sample.select("label").distinct().count() < 2:
            return SpanModel()
        names = [c for c in rows.columns if c[0] == "f"]
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(sample)
        fitted = GBTClassifier(maxIter=3, maxDepth=3, stepSize=0.3, seed=7, labelCol="label").fit(vectors)
    finally:
        sample.unpersist()
    model = SpanModel(tuple(t.toDebugString for t in fitted.trees), tuple(fitted.treeWeights))
    scored = rows.where(~half).select("kind", F.round(model.score(F.array(*names)), 4).alias("score"), "label")
    counts = scored.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count("*").alias("all")).collect()
    thresholds: dict[str, float] = {}
    totals = {kind: [0.0, 0] for kind in KINDS}
    for r in sorted(counts, key=lambda r: -r["score"]):
        total = totals[r["kind"]]
        total[0] += r["right"]
        total[1] += r["all"]
        if total[0] >= precision * total[1]:
            thresholds[r["kind"]] = r["score"] - 1e-4
    thresholds |= {kind: DEFAULT for kind, (_, n) in totals.items() if n < RARE}
    return SpanModel(model.trees, model.weights, tuple(sorted(thresholds.items())))


def find_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Every row of ``docs`` (as ``row``) with its accepted ``spans``, by kind, then place.

    A null text has none. Equal rows get equal spans.
    """
    return candidate_spans(docs, whole_row(docs)).select("row", F.filter("candidates", model.accepts).alias("spans"))


def redact(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """``docs`` with each accepted span replaced by its kind in angle brackets.

    Spans that overlap become one gap, named for the first of them. ``n_chars``, if there
    is such a column, becomes the new length. Texts without spans, also null, stay as they are.
    """
    found = find_spans(docs, model or fit_spans(docs))
    text = F.col("row.text")
    by_place = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}+"), F.lit(0))

    def cleaned(spans: Column, reach: Column, pieces: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            """The text between two places, taken from the pieces that hold it, as counting from the text's start takes long."""
            first, last = (F.floor(place / PIECE).cast("int") for place in (start, end))
            return F.substring(F.array_join(F.slice(pieces, first + 1, last - first + 1), ""), start % PIECE + 1, end - start)

        def gap(s: Column, i: Column) -> Column:
            done = F.coalesce(F.get(reach, i - 1), F.lit(0))
            return F.when(s["start"] >= done, F.concat(between(done, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")

        return F.concat(F.array_join(F.transform(spans, gap), ""), between(F.element_at(reach, -1), F.length(text)))

    reach = lambda spans: running(F.transform(spans, lambda s: s["end"]), F.greatest)
    clean = bound(by_place, lambda spans: bound(reach(spans), lambda ends: bound(pieces, lambda held: cleaned(spans, ends, held))))
    cleaned_rows = found.select("row", F.when(F.size("spans") > 0, clean).otherwise(text).alias("clean"))
    same = F.col("clean").eqNullSafe(text)
    fresh = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return cleaned_rows.select(
        *[F.when(same, F.col(f"row.`{c}`")).otherwise(fresh[c]).alias(c) if c in fresh else F.col(f"row.`{c}`").alias(c) for c in docs.columns]
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """The personal data of every document: counts of checked spans, and all spans."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_spans(docs, fit_spans(docs)).select("row.doc_id", "spans", F.filter("spans", lambda s: s["checked"]).alias("base"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(k) for k in CHECKED], F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
