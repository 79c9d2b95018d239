"""A small labelled training set for the PII tagger. All values are synthetic and generated from templates.

Add your own rows to cover more PII kinds, or hard negatives from your corpus.
"""

import re
from random import Random
from string import ascii_letters, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recfunnel.llm import filler
from recfunnel.llm.kernels.word_shapes import CUE_WORDS
from recfunnel.llm.pii import SPANS_SCHEMA

# Placeholders: # is a digit, ^ an uppercase letter, {w} a word, {W} a capitalised word, {hex} and {key} random strings,
# and any other name in braces a cue word from that group. PII spans are delimited by « and ».
PII_TEMPLATES = {
    "name": [
        "{Title}. «{W} {W}»",
        "{Title} «{W} {W}»",
        "{Title}. «{W}»",
        "{Title} «{W}»",
        "my {naming} is «{W} {W}»",
        "{Naming}: «{W} {W}»",
        "{naming} «{W} {W}»",
        "{Greeting} «{W} {W}»",
        "{Greeting}, «{W} {W}»",
    ],
    "address": [
        "«## {W} {Road}»",
        "«### {W} {W} {Road}»",
        "«#### {W} {Road}»",
        "«## {road_first} {W}»",
    ],
    "contact": [
        "«{w} at {w} dot {w}»",
        "«{w} [at] {w} [dot] {w}»",
        "«{w}(at){w}(dot){w}»",
    ],
    "telephone": [
        "«(###) ###-####»",
        "«###-###-####»",
        "«###.###.####»",
        "«###-###-####» {w} «(###) ###-####»",
        "«+# (###) ###-####»",
        "{Phone}: «0### #######»",
        "{phone} «0# ## ## ## ##»",
        "{phone} «### ### ####»",
        "{Phone}: «##########»",
    ],
    "account": [
        "«################»",
        "«#### #### #### ####»",
        "«####-####-####-####»",
        "«###-##-####»",
        "«#### #### #### ####» {w} «################»",
        "«^^####################»",
        "{Account}: «^^## #### #### #### #### ##»",
        "{account} «#########»",
    ],
    "secret": [
        '{secret} = "«{hex}»"',
        '{secret} = "«{key}»"',
        "{secret}=«{key}»",
        "{secret}: '«{hex}»'",
        "{Secret}: «{W}##{w}#»",
        "{Secret} «{key}»",
        "«^^^^#^^^^^##^^^^^#^^»",
    ],
    "": [
        "in ####",
        "####-##-##",
        "##/##/####",
        "##:##",
        "#.#",
        "version #",
        "#.##.#",
        "###.##.###.##",
        "###.###.###.###",
        "$#,###.##",
        "#,###,###",
        "##%",
        "(####)",
        "###-###",
        "####-####",
        "## {w}",
        "### {W}",
        "######",
        "^^ ^^-^^ #.#",
        "{W} {W}",
        "^^^ {W} {W} {W}",
        "{W} {W}, {W} #.#",
        '"{W} {w}"',
        '{w} = "{w}"',
        "{w}.##@{w}#.{w}.{w}",
        "{w}#",
        "{hex}",
        "at {w}",
        "at {w}. {W}",
        "a {w} at a",
        "{w} at at {w} at {w} {w} at {w}",
        "At {W}",
        "At. {W}",
        "At At At At At At At At",
        "at at at at at at at at",
        "{W} {W} {W} {W} {W} {W} {W} {W} {W} {W} {W} {W}",
        "^ ^ ^ ^ ^ ^ ^ ^",
        "^^^ ^^^^^ ^^ ^^^^ ^^^ ^^^^^^ ^^^ ^^^^",
        "## ## ## # ## ### ## ##",
        "{Secret} {w}",
        "{secret}. {W}",
        "{naming} {w}. {W}",
        "{greeting}. {W}",
        "{Greeting} {w}",
        "{title}. {W}",
        "{title} {w}",
        "{w} {road}",
        "{road_first} {w}",
        "{phone} {w}",
        "{account} {w}",
        "{w} dot {w}",
        "{w}*** {w}%%% {W}&&&",
        "^^^^!! ^^!!",
        "{w} | {W} |",
    ],
}


def generate_pii_examples(
    spark: SparkSession, per_layout: int = 16, seed: int = 0
) -> DataFrame:
    """Generate ``per_layout`` rows of ``text`` and ``spans`` per template, varying its position in the sentence."""
    rng = Random(seed)
    rows = [
        _generate_example(rng, kind, template)
        for kind, group in PII_TEMPLATES.items()
        for template in group * per_layout
    ]
    schema = to_arrow_schema(StructType.fromDDL(f"text string, spans {SPANS_SCHEMA}"))
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _generate_example(rng: Random, kind: str, template: str) -> dict:
    prefix = rng.choice(
        [
            "",
            *[
                filler.words(rng, 1, 4) + sep
                for sep in (" ", " ", " a ", ", ", ". ", ".\n")
            ],
        ]
    )
    ending = filler.words(rng, 1, 4).lower() + "."
    next_sentence = filler.words(rng, 1, 3) + "."
    suffix = rng.choice(
        [
            "",
            ".",
            f" {ending}",
            f" {ending}",
            f", {ending}",
            f". {next_sentence}",
            f"\n{next_sentence}",
        ]
    )
    if kind not in ("name", "address") and rng.random() < 0.3:
        suffix = rng.choice([f" {next_sentence}", f"$$$ {ending}", f"!! {ending}"])
    text = (
        prefix
        + re.sub(
            r"[#^]|\{\w+\}",
            lambda match: _fill_placeholder(rng, match[0].strip("{}")),
            template,
        )
        + suffix
    )
    matches = enumerate(re.finditer("«.*?»", text))
    spans = [
        (kind, match.start() - 2 * i, match.end() - 2 * i - 2) for i, match in matches
    ]
    return {"text": re.sub("[«»]", "", text), "spans": spans}


def _fill_placeholder(rng: Random, placeholder: str) -> str:
    if placeholder in ("#", "^"):
        return rng.choice(digits if placeholder == "#" else ascii_uppercase)
    if placeholder in ("hex", "key"):
        alphabet = digits + ("abcdef" if placeholder == "hex" else ascii_letters)
        return "".join(rng.choices(alphabet, k=rng.choice([16, 24, 32, 40])))
    value = (
        filler.random_word(rng)
        if placeholder in ("w", "W")
        else rng.choice(CUE_WORDS[placeholder.lower()].split())
    )
    return value.capitalize() if placeholder[0].isupper() else value
