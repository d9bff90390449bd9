"""Generate PII training data by inserting synthetic values into lines of an unlabelled corpus."""

import random
import string
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, length, split, xxhash64

from tidebook.llm import documents
from tidebook.llm.documents import RANK, TEXT
from tidebook.llm.pii_features import CUES, NON_PII_CUES
from tidebook.llm.pii_spans import KINDS, PREFILTER_PATTERN, passes_luhn
from tidebook.llm.sampling import sample_by_hash

# Template placeholders: # is a digit, N a digit from 2 to 9, X a hexadecimal digit, B an integer
# from 0 to 255, W a word and T a top-level domain.
# Templates labelled as PII unless a preceding non-PII cue overrides the label:
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        *("W@W.T", "W.W##@W.W.T", "Wé.W@W#.T", "üW@W.T", "Wñ.##@W#.W.T", "W @ W.T"),
        *("W [at] W [dot] T", "W.W(at)W.T", "W{at}W{dot}T", "W at W dot T"),
    ),
    "ip": (
        *(
            "B.B.B.B",
            "B[.]B[.]B[.]B",
            "B.B.B[.]B",
            "2001:XXX::XXXX:X",
            "fe80::XXXX:XXX:XXXX:XXXX",
        ),
        "2XXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX",
    ),
    "card": (
        *(
            "4###############",
            "5### #### #### ####",
            "4###-####-####-####",
            "4###.####.####.####",
        ),
        *(
            "37#############",
            "34## ###### #####",
            "37##-######-#####",
            "36## ###### ####",
        ),
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "+1 (###) N##-####",
        ),
        *(
            "+N# ## #### ####",
            "+N##########",
            "0N ## ## ## ##",
            "0N# #### ####",
            "0N##/#######",
        ),
    ),
    "ssn": ("N##-##-####", "1##-##-####"),
}
# Templates labelled as PII only when preceded by a matching cue:
_AMBIGUOUS_TEMPLATES = {
    "email": ("W@W",),
    "card": ("################", "#### #### #### ####", "####-####-####-####"),
    "phone": ("N##N######", "N##-####", "N## ### ###", "0N########"),
    "ssn": ("N########", "N## ## ####"),
}
# Hard negatives that only resemble PII:
_NON_PII_TEMPLATES = (
    *(
        "20##-0N-1#",
        "1#.0N.19##",
        "0N/2#/20##",
        "20##-0N-2# 1#:3#:0#",
        "1#:2#:4#",
        "19##-20##",
    ),
    *(
        "19## 19## 20##",
        "N ### ###.##",
        "N.###.###",
        "N#####.##",
        "#.########",
        "## ## # ### ##",
    ),
    *(
        "978-#-###-#####-#",
        "N####-####",
        "9##.B.B.B",
        "B.B.4##.B",
        "B.3##.B.7##",
        "#.#.#.#.#",
    ),
    *("W@##", "XX:XX:XX:XX:XX:XX", "+N# ###", "+N### #### #### #### #", "+N ###-###"),
    *("X" * size for size in (16, 32, 40, 40, 64, 64)),
    *("#" * size for size in (7, 8, 11, 12, 13, 14, 15, 17, 19, 22)),
)
_DOMAINS = ("com", "org", "net", "de", "fr", "es", "info")

_N_CONTEXT_LINES = 1000
_CONTEXT_LINE_CHARS = (20, 200)


def generate_synthetic_examples(docs: DataFrame, n_examples: int = 8000) -> DataFrame:
    """Insert synthetic PII or hard negatives into corpus lines, labelling the PII in ``spans``.

    Up to 1,000 short lines with no PII candidates are taken from a hash-based sample of up to 1,000
    documents. If no lines qualify, values are generated without corpus context. The output is
    deterministic for a given corpus.
    """
    texts = docs.select(documents.rank().alias(RANK), TEXT)
    sampled_ranks = sample_by_hash(texts.select(RANK), RANK, _N_CONTEXT_LINES)
    sampled_docs = texts.join(broadcast(sampled_ranks), RANK, "left_semi")
    lines = sampled_docs.select(explode(split(TEXT, "\n")).alias("line"))
    eligible = lines.where(
        length("line").between(*_CONTEXT_LINE_CHARS)
        & ~col("line").rlike(PREFILTER_PATTERN)
    )
    sampled_lines = eligible.orderBy(xxhash64("line")).limit(_N_CONTEXT_LINES).collect()
    carriers = sorted({row.line for row in sampled_lines}) or [""]
    schema = "text string, spans array<struct<kind:string,start:long,end:long>>"
    seeds = docs.sparkSession.range(n_examples, numPartitions=n_examples // 2000 + 1)
    return seeds.mapInArrow(partial(_generate_example_batches, carriers), schema)


def _generate_example_batches(
    carriers: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    span_type = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span_type)})
    for batch in batches:
        rows = [
            _generate_example(carriers, random.Random(seed))
            for seed in batch[0].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, schema)


def _generate_example(carriers: Sequence[str], rng: random.Random) -> dict:
    kind, value, cue = _sample_labelled_value(rng)
    words = rng.choice(carriers).split()
    index = rng.randint(0, len(words))
    cue_phrase = (
        [cue + rng.choice(("", ":", " number", " no.", " is", " me on"))] if cue else []
    )
    prefix = " ".join([*words[:index], *cue_phrase, ""]) + rng.choice(
        ("", "", "", "", '"', "\n")
    )
    suffix = rng.choice((" ", " ", " ", ", ", ". ", "\n", '" ', "! ")) + " ".join(
        words[index:]
    )
    spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return {"text": prefix + value + suffix.rstrip(), "spans": spans}


def _sample_labelled_value(rng: random.Random) -> tuple[str | None, str, str | None]:
    """Sample a (kind, value, preceding cue word) tuple. The kind is ``None`` for non-PII values."""
    kind, roll = rng.choice(KINDS), rng.random()
    pii_cue = rng.choice(CUES[kind])
    non_pii_cue = rng.choice(NON_PII_CUES)
    cue = rng.choice((None, None, pii_cue, non_pii_cue))
    if roll < 0.4:
        value = _value(
            rng.choice(_UNAMBIGUOUS_TEMPLATES[kind]),
            rng,
            luhn=True if kind == "card" else None,
        )
        is_negative = cue == non_pii_cue and kind not in ("email", "card")
        return None if is_negative else kind, value, cue
    if roll < 0.65 and kind in _AMBIGUOUS_TEMPLATES:
        value = _value(
            rng.choice(_AMBIGUOUS_TEMPLATES[kind]),
            rng,
            luhn=False if kind == "card" else None,
        )
        return kind if cue == pii_cue else None, value, cue
    return None, _value(rng.choice(_NON_PII_TEMPLATES), rng), cue


def _value(template: str, rng: random.Random, luhn: bool | None = None) -> str:
    """Fill a template randomly, retrying until the Luhn check result equals ``luhn``, if given."""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: rng.choice(string.digits[2:]),
        "X": lambda: rng.choice(string.hexdigits[:16]),
        "B": lambda: str(rng.randrange(256)),
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 10))),
        "T": lambda: rng.choice(_DOMAINS),
    }
    while True:
        value = "".join(
            generators[char]() if char in generators else char for char in template
        )
        if luhn is None or luhn == passes_luhn("".join(filter(str.isdigit, value))):
            return value
