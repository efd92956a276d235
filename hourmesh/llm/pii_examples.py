"""Synthetic training data for bootstrapping the PII tagger when no annotated text exists.

Values are generated from the templates below and embedded in context sampled from the corpus, so
the tagger also learns what non-PII text looks like in that corpus.
"""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hourmesh.llm.corpus import sample_by_id, select_texts

EXAMPLES_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# Template syntax: <...> marks the span, {a|b} is a choice, and {x3} or {x3-8} generates that many
# characters from one of these alphabets.
_ALPHABETS = {
    "9": string.digits,
    "x": string.ascii_lowercase,
    "X": string.ascii_uppercase,
    "h": "0123456789abcdef",
    "K": string.ascii_uppercase + "234567",
    "k": string.ascii_letters + string.digits,
    "s": "!#$%&()*+,-./:;?[]^_|~",
    "u": "äéñßжяΩλ漢字😀€…",
}
_TEMPLATES = {
    "mailbox": (
        "{|mail |contact: }<{x3-9}{|.|_}{90-3}@{x3-8}{|.mail}.{com|org|net}>",
        "<{x3-9} {[at]|(at)} {x3-8} {[dot]|(dot)} {com|org|net}>",
        "<{x3-9}{[at]|(at)}{x3-8}.{com|org|net}>",
    ),
    "telephone": (
        "{||call |tel: }<{|+1 }({93}) {93}-{94}>",
        "{||call |phone }<{93}-{93}-{94}>",
        "{||tel. }<+{92} {92-3} {93-4} {94}>",
        "{tel.|phone:|fax} <0{92-4} {96-7}>",
    ),
    "host": (
        "<{h4}:{h3-4}:{h1-4}:{h1-4}:{h4}:{h4}:{h2-4}:{h4}>",
        "<{h2}:{h2}:{h2}:{h2}:{h2}:{h2}>",
    ),
    "account": (
        "{|IBAN }<{X2}{92} {94} {94} {94} {94} {92}>",
        "{|IBAN }<{X2}{920-22}>",
        "{|card }<3{93} {96} {95}>",
    ),
    "identifier": ("{|SSN |ssn: }<{93}-{92}-{94}>", "passport {|number }<{X1}{97-8}>"),
    "secret": (
        "{||key }<AKIA{K16}>",
        "<{ghp_|sk_live_|xoxb-}{k24-36}>",
        "<{password|secret|api_key|token}={h16-32}>",
        "<{password|secret|api_key|token}={k12-32}>",
        '{password|secret|api_key|token}{ =|:} "<{h24-64}>"',
        "{Bearer|password:|token:} <{k20-40}>",
    ),
    "person": (
        "{Mr.|Mrs.|Ms.|Dr.|Prof.} <{X1}{x2-8} {X1}{x3-9}>",
        "{my name is|signed by|Name:} <{X1}{x2-8} {X1}{x3-9}>",
    ),
    "address": ("<{91-4} {X1}{x3-9} {Street|Road|Avenue|Lane}>",),
}
# Hard negatives that resemble PII. Plain IP and card number formats are included because shape
# alone cannot identify them; the regex validators detect the real ones.
_NEGATIVE_TEMPLATES = (
    "{91-6}",
    "{91-3} {91-4} {91-3} {92-5}",
    "{94}-{92}-{92}{| 12:30|T08:15:00}",
    "{91-2}/{91-2}/{94}",
    "{Version|version|section} {91}{|.0|.1.2}",
    "{91-3}.{91-3}.{91-3}.{91-4}",
    "{|order }{910-19}",
    "{94} {94} {94} {94}",
    "{94}-{94}-{94}-{94}",
    "{$|#|}{91-3},{93}{|.50|%}",
    "Copyright {(c) |}{94}{|-2020} {X1}{x3-8} {X1}{x3-8}",
    "{X1}{x2-8} {X1}{x3-9} {X1}{x3-9}",
    "{X1}{x1-3}. {X1}{x2-9}{|.|,} {X1}{x2-9}",
    "{x3-8}. {X1}{x1-2}. {X1}{x2-9}",
    "{X2-22}{|!|!!}",
    "{x14-40}",
    "{x8-20}{|,|.}{...|?!|)|***|--}",
    "{x3-9}{=| = }{91-4}",
    '{x3-9} = "{x3-12}"',
    "https://{x4-9}.org/{x3-9}/{92-6}",
    "{x2-6}{91-2}",
    "{x0-6}{s1-3}{x2-12}{s1-3}{x0-6}",
    "{X0-2}{u1-6}{x0-5}{s0-2}{u1-6}{x0-5}",
)
_FILLER_WORDS = (
    "we sent the note to them and it was on file for a week with no reply".split()
)
_PLACEHOLDER_PATTERN = re.compile(r"\{(?:([9xXhKksu])(\d+)(?:-(\d+))?|([^{}]*))\}")


def generate_synthetic_examples(
    docs: DataFrame, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate `count` rows of `text` and `spans`, using context from up to `count` documents."""
    start_expr = (
        "1 + CAST(pmod(xxhash64(text), greatest(length(text) - 160, 1)) AS int)"
    )
    excerpts = select_texts(docs).selectExpr(
        "doc_id", f"substring(text, {start_expr}, 160) AS excerpt"
    )
    # Drop words that might be real PII, since they would be mislabelled as non-PII.
    contexts = [
        [
            word
            for word in excerpt.split()[1:-1]
            if not re.search("[0-9@=]|[A-Z]{18}", word)
        ]
        for _, excerpt in sample_by_id(excerpts, count).collect()
    ]
    contexts = [*filter(None, contexts), _FILLER_WORDS]
    rng = random.Random(seed)
    rows = [
        (_generate_example if i % 3 else _generate_non_pii_text)(
            rng.choice(contexts), rng
        )
        for i in range(count)
    ]
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(EXAMPLES_SCHEMA)))
    return docs.sparkSession.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, row_type))
    )


def _generate_non_pii_text(words: list[str], draw: random.Random) -> tuple[str, list]:
    """Generate a negative example with random casing, punctuation, concatenation and repetition."""
    case_fn = draw.choice([str, str, str.capitalize, str.capitalize, str.upper])
    suffix = draw.choice(
        ["", "", ".", ",", draw.choice(string.punctuation) * draw.randint(1, 4)]
    )
    group_size = draw.choice([1, 1, 1, 2, 3])
    repeats = draw.choice([1, 1, 1, 8])
    compounds = (
        "".join(words[i : i + group_size]) for i in range(0, len(words), group_size)
    )
    return (
        " ".join(
            [case_fn(word) + suffix for word in compounds for _ in range(repeats)][:16]
        ),
        [],
    )


def _generate_example(
    words: list[str], draw: random.Random
) -> tuple[str, list[tuple[str, int, int]]]:
    def fill_placeholder(match: re.Match) -> str:
        alphabet, min_length, max_length, choices = match.groups()
        if alphabet is None:
            return draw.choice(choices.split("|"))
        length = draw.randint(int(min_length), int(max_length or min_length))
        return "".join(draw.choices(_ALPHABETS[alphabet], k=length))

    templates = [
        (kind, template)
        for kind, group in [*_TEMPLATES.items(), ("", _NEGATIVE_TEMPLATES)]
        for template in group
    ]
    kind, template = draw.choice(templates)
    insert_at = draw.randint(0, len(words))
    value = _PLACEHOLDER_PATTERN.sub(fill_placeholder, template) + draw.choice(
        ["", "", "", ".", ","]
    )
    before = words[max(insert_at - draw.randint(0, 7), 0) : insert_at]
    after = words[insert_at : insert_at + draw.randint(0, 7)]
    start = sum(len(word) + 1 for word in before)
    spans = (
        [(kind, start + value.index("<"), start + value.index(">") - 1)] if kind else []
    )
    return " ".join([*before, re.sub("[<>]", "", value), *after]), spans
