"""Identify the language of texts by fusing several kinds of evidence with Bayes' rule.

The text itself speaks through the frequencies of its three-byte sequences in each language. It is joined by what the
source declares, by the suffix of its address and by the languages its host usually has. How far a
declaration or a suffix can be trusted is counted over the whole corpus, as is every host's mix of languages,
smoothed towards that of its parent domain and that towards the whole corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import bound_batches, frugal_batches, small_side, stored, table, unit_hash
from churnlens.llm.html_text import extract_pages

#: About so many labelled texts of each language train the text model.
SAMPLE_TEXTS = 2000
#: Sequence tables of so many languages are held in memory at once; more take further passes over the texts.
LANGUAGES_AT_ONCE = 128
#: Neighbouring sequences overlap, so their evidence counts by this factor.
TEMPER = 0.3
#: Weight, in documents, of a parent's mix of languages in that of a host.
SMOOTHING = 5.0
#: A declared language with a region, script or encoding, as in ``en-US``; only the language counts.
REGION = r"^(\p{L}{2,})[-_.@].*$"
_GRAMS = 1 << 16
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[np.r_[0:65, 91:97, 123:128]] = 32  # all but letters and bytes of other scripts
_SLICE = 1_000_000


def _grams(column: pa.Array):
    """For slices of a text column: first and last row, sequence codes, and where each row's begin."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + _SLICE, "right")) - 1)
        text = _FOLD[data[bounds[first] : bounds[last]]]
        code = np.zeros(len(text), np.uint32)
        code[2:] = (text[2:] + text[1:-1] * 331 + text[:-2] * 109_561) * 2_654_435_761 >> 16 if len(text) > 2 else 0
        cuts = bounds[first : last + 1] - bounds[first]
        # A row's first two places would reach into the row before; blank stretches say nothing.
        use = np.ones(len(text), bool)
        use[2:] = (text[2:] != 32) | (text[1:-1] != 32)
        for k in (0, 1):
            use[np.minimum(cuts[:-1] + k, max(len(text) - 1, 0))[cuts[:-1] + k < len(text)]] = False
        yield first, last, code, use, cuts
        first = last


def declared_languages(labelled: DataFrame) -> dict[str, int]:
    """Every language in the column ``label`` and its number of rows, by name."""
    sizes = labelled.where("label IS NOT NULL").groupBy("label").count()
    return dict(sorted(tuple(r) for r in sizes.collect()))


def text_model(labelled: DataFrame, sizes: dict[str, int]) -> tuple[list[str], np.ndarray]:
    """Languages and the log probability of each sequence code in them, from (``id``, ``text``, ``label``).

    ``sizes`` has the languages to model and their numbers of rows. Those without any sequence are left out.
    """
    languages = list(sizes)
    share = F.create_map(*(F.lit(x) for k in languages for x in (k, SAMPLE_TEXTS / sizes[k])))
    sample = labelled.where(F.col("label").isin(languages)).where(unit_hash(F.col("text"), F.col("id"), seed="sample") < share[F.col("label")])

    def count(batches):
        number = {x: k for k, x in enumerate(languages)}
        for batch in batches:
            labels = np.array([number[x] for x in batch.column(1).to_pylist()], np.int64)
            total = np.zeros(len(languages) * _GRAMS, np.int64)
            for first, last, code, use, cuts in _grams(batch.column(0)):
                key = np.repeat(labels[first:last], np.diff(cuts)) * _GRAMS + code
                total += np.bincount(key[use], minlength=len(total))
            keys = np.flatnonzero(total)
            yield pa.record_batch({"key": pa.array(keys), "n": pa.array(total[keys])})

    found = sample.select("text", "label").mapInArrow(frugal_batches(count), "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(languages) * _GRAMS)
    counts[found["key"].to_numpy()] = found["n"].to_numpy()
    counts = counts.reshape(len(languages), _GRAMS)
    speaks = counts.any(axis=1)
    counts = counts[speaks] + 0.5
    return [x for x, y in zip(languages, speaks, strict=True) if y], np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _score(rows: DataFrame, logs: np.ndarray, last_pass: bool) -> DataFrame:
    """Append the log probability of each row's text in the languages of ``logs`` to ``text_says``.

    The last pass gives up the text.
    """
    shared = rows.sparkSession.sparkContext.broadcast(np.ascontiguousarray(logs))

    def score(batches):
        logs = shared.value
        for batch in batches:
            for first, last, code, use, cuts in _grams(batch.column("text")):
                part = batch.slice(first, last - first)
                begins = np.concatenate([[0], np.cumsum(use)])[cuts]
                code = code[use]
                says = np.empty((last - first, len(logs)))
                for k in range(len(logs)):
                    says[:, k] = np.diff(np.concatenate([[0.0], np.cumsum(logs[k][code], dtype=np.float64)])[begins])
                says = np.hstack([part.column("text_says").flatten().to_numpy().reshape(last - first, -1), says])
                text = part.column("text")
                out = {name: part.column(name) for name in part.schema.names}
                out["text_says"] = pa.array(list(says), pa.list_(pa.float64()))
                out["speaks"] = pa.array(np.diff(begins) > 0)
                out["letters"] = pa.compute.match_substring_regex(text.fill_null(""), r"\pL")
                out["text"] = pa.nulls(len(text), text.type) if last_pass else text
                yield pa.record_batch(out)

    return rows.mapInArrow(frugal_batches(score), rows.schema)


def _language_counts(rows: DataFrame, evidence: str, languages: int) -> tuple[DataFrame, int, np.ndarray]:
    """How often texts of each language, judged by the text alone, come with each value of ``evidence``.

    Returns the values with their counts (language number ``k``, ``n``), the number of values, and the counts of all values together.
    """
    found = rows.where(F.col(evidence).isNotNull()).groupBy(evidence, "by_text").agg(F.count("*").alias("n"))
    pair = F.when(F.col("by_text").isNotNull(), F.struct(F.col("by_text").alias("k"), "n"))
    values = stored(found.groupBy(evidence).agg(F.collect_list(pair).alias(f"{evidence}_counts")), evidence)
    total = np.zeros(languages)
    for k, n in values.select(F.inline(f"{evidence}_counts")).groupBy("k").agg(F.sum("n")).collect():
        total[k] = n
    return values, values.count(), total


def _matrix(counts: pa.Array, languages: int) -> np.ndarray:
    """Lists of (language number, count) as rows of a matrix."""
    out = np.zeros((len(counts), languages))
    number, n = counts.flatten().flatten()
    out[np.repeat(np.arange(len(counts)), pa.compute.list_value_length(counts).fill_null(0).to_numpy()), number.to_numpy()] = n.to_numpy()
    return out


def identify_languages(texts: DataFrame, least: float = 0.5) -> DataFrame:
    """Identify the language of each row of ``texts``.

    ``texts`` has ``id`` (long), ``text`` and the evidence ``declared``, ``suffix``, ``host`` and ``parent``
    (strings; null where unknown). Declared languages also label the sample that trains the text model; every one is told apart, but not its regions (``en-US`` is ``en``).
    Returns ``id``, ``language`` (null if none was found), ``confidence`` (its posterior probability),
    ``text_language`` (by the text alone; null for one or two letters) and ``accepted``: the text has letters
    and the confidence is at least ``least``. ``accepted`` is null where a text with letters could not be judged: it is too short
    for a clear answer, or no text of the corpus declares a language. Texts without letters are never accepted.
    Equal rows get equal results.
    """
    bound_batches(texts.sparkSession)
    declared = F.regexp_replace(F.lower(F.trim("declared")), REGION, "$1")
    texts = texts.withColumn("declared", F.when(declared != "", declared))
    texts = texts.withColumn("parent", F.when(F.col("host").isNotNull(), F.coalesce("parent", F.lit(""))))
    labelled = texts.select("id", "text", F.col("declared").alias("label"))
    sizes = list(declared_languages(labelled).items())
    models = [text_model(labelled, dict(sizes[k : k + LANGUAGES_AT_ONCE])) for k in range(0, len(sizes), LANGUAGES_AT_ONCE)]
    models = [(names, logs) for names, logs in models if names]
    languages = [x for names, _ in models for x in names]
    if not languages:
        none = F.lit(None).cast("string")
        accepted = F.when(F.col("text").rlike(r"\pL"), F.lit(None)).otherwise(F.lit(False))
        return texts.select("id", none.alias("language"), F.lit(0.0).alias("confidence"), none.alias("text_language"), accepted.alias("accepted"))

    unknown = F.lit(None).cast("boolean")
    rows = texts.select(
        "id", "text", "declared", "suffix", "host", "parent", F.array().cast("array<double>").alias("text_says"), unknown.alias("speaks"), unknown.alias("letters")
    )
    for k, (_, logs) in enumerate(models):
        rows = _score(rows, logs, k == len(models) - 1)
        if k < len(models) - 1:
            rows = stored(rows, "some_scores")
    by_text = F.when(F.col("speaks"), F.array_position("text_says", F.array_max("text_says")).cast("int") - 1)
    rows = stored(rows.drop("text").withColumn("by_text", by_text), "text_scores")

    values, totals = {}, {}
    for evidence in ("declared", "suffix", "host", "parent"):
        known, values[evidence], totals[evidence] = _language_counts(rows, evidence, len(languages))
        rows = rows.join(small_side(known), evidence, "left")
    whole = (totals["host"] + 1) / (totals["host"].sum() + len(languages))

    def fuse(batches):
        names = np.array([*languages, None], object)
        smooth = lambda counts, above: (counts + SMOOTHING * above) / (counts.sum(axis=1, keepdims=True) + SMOOTHING)
        for batch in batches:
            step = max(1, 1_000_000 // len(languages))
            for part in (batch.slice(k, step) for k in range(0, batch.num_rows, step)):
                given = lambda evidence: part.column(evidence).is_valid().to_numpy(zero_copy_only=False)[:, None]
                counts = lambda evidence: _matrix(part.column(f"{evidence}_counts"), len(languages))
                fused = TEMPER * part.column("text_says").flatten().to_numpy().reshape(part.num_rows, -1)
                for evidence in ("declared", "suffix"):
                    if given(evidence).any():
                        fused += given(evidence) * np.log((counts(evidence) + 0.5) / (totals[evidence] + 0.5 * values[evidence]))
                fused += given("host") * np.log(smooth(counts("host"), smooth(counts("parent"), whole)))
                letters = part.column("letters").to_numpy(zero_copy_only=False).astype(bool)
                speaks = part.column("speaks").to_numpy(zero_copy_only=False).astype(bool)
                confidence = np.where(letters, 1 / np.exp(fused - fused.max(axis=1, keepdims=True)).sum(axis=1), 0.0)
                yield pa.record_batch(
                    {
                        "id": part.column("id"), "language": pa.array(names[np.where(letters, fused.argmax(axis=1), -1)], pa.string()),
                        "confidence": pa.array(confidence), "text_language": pa.array(names[part.column("by_text").fill_null(-1).to_numpy()], pa.string()),
                        "accepted": pa.array(confidence >= least, mask=letters & ~speaks & (confidence < least)),
                    }
                )

    return rows.mapInArrow(frugal_batches(fuse), "id long, language string, confidence double, text_language string, accepted boolean")


def identify_documents(docs: DataFrame) -> DataFrame:
    """Languages of ``docs`` (``doc_id``, ``text``, ``lang`` as declared, ``source`` as host)."""
    none = F.lit(None).cast("string")
    texts = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), none.alias("suffix"), F.col("source").alias("host"), none.alias("parent"))
    return identify_languages(texts).withColumnRenamed("id", "doc_id")


def document_languages(spark, folder: str) -> DataFrame:
    """Language of every document."""
    return identify_documents(table(spark, folder, "documents"))


def page_languages(spark, folder: str) -> DataFrame:
    """Language of every web page's main text, with the page's markup and address as evidence."""
    pages = table(spark, folder, "pages")
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z]+://(?:[^/@]*@)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-z]+)", 1))
    filled = lambda c: F.when(c != "", c)
    marked = stored(pages.select("page_id", filled(declared).alias("declared"), filled(host).alias("host")).dropDuplicates(["page_id"]), "markup")
    texts = extract_pages(pages).select(F.col("page_id").alias("id"), "text").join(marked, F.col("id") == F.col("page_id"), "left")
    return identify_languages(
        texts.select("id", "text", "declared", F.substring_index("host", ".", -1).alias("suffix"), "host", F.substring_index("host", ".", -2).alias("parent"))
    ).withColumnRenamed("id", "page_id")
