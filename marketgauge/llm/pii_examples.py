"""Synthetic sentences with PII annotations, for training when no labelled data is available.

All names, numbers and keys are randomly generated. Hard negatives, such as versions, prices and
ordinary dates, are mixed in so that the model learns not to flag them.
"""

import random
import re
import string
from collections.abc import Iterator

from marketgauge.llm.filler import generate_filler_text
from marketgauge.llm.pii_patterns import Span
from marketgauge.llm.pii_segments import LEXICON

# Template syntax: < and > delimit the entity, "#" is a digit, "{hex:n}" and similar are n
# characters from that alphabet, "{word}" and "{Word}" are filler, and other names are word classes.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "caps": string.ascii_uppercase,
    "code": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
}
TEMPLATES = {
    "name": [
        "<{given} {Word}>",
        "<{given} {Word}>",
        "<{given} {given} {Word}>",
        "<{given} {caps:1}. {Word}>",
        "<{given} {Word}-{Word}>",
        "{title}. <{Word}>",
        "{title} <{Word}>",
        "{title}. <{Word} {Word}>",
        "{title}. <{given} {Word}>",
    ],
    "address": [
        "<## {Word} {street}>",
        "<### {Word} {street}>",
        "<#### {Word} {Word} {street}>",
        "<# {Word} {street}, {Word}>",
        "<### {Word} {street}, {Word}, {caps:2} #####>",
        "<#### {Word} {street}, {Word} #####>",
    ],
    "birth_date": [
        "{birth} <19##-0#-1#>",
        "{birth}: <0#/2#/19##>",
        "{birth}: <1#.0#.19##>",
        "{birth} {word} <{month} 1#, 19##>",
        "{birth} {word} <# {month} 19##>",
        "{birth} {word} <2# {month} 19##>",
        "{birth} {word} <19##-0#-1#>",
    ],
    "national_id": [
        "<###-##-####>",
        "{identity}: <###-##-####>",
        "{identity} {word} <#########>",
        "{identity}: <{caps:1}########>",
        "{identity} <{caps:2}######{caps:1}>",
    ],
    "account": [
        "<################>",
        "<################>",
        "<#### #### #### ####>",
        "<####-####-####-####>",
        "<{caps:2}####################>",
        "{bank} <{caps:2}## #### #### #### #### ##>",
        "{bank}: <{caps:2}## {caps:4} #### #### #### ##>",
        "{bank} {word} <##########>",
    ],
    "telephone": [
        "<+# (###) ###-####>",
        "<+# (###) ###-####>",
        "<+## ## #### ####>",
        "<+###########>",
        "<(###) ###-####>",
        "<###-###-####>",
        "<###.###.####>",
        "{call}: <### ### ####>",
        "{call} <0#### ######>",
        "{call}: <0# ## ## ## ##>",
        "{call} {word} <###-####>",
    ],
    "mailbox": [
        "<{word} [at] {word} [dot] {word}>",
        "<{word}(at){word}(dot){word}>",
        "<{word}.{word} (at) {word}.{word}>",
        "<{word}[at]{word}.{word}>",
        "<{word} @ {word}.{word}>",
    ],
    "secret": [
        '{secret} = "<{hex:40}>"',
        "{secret}=<{hex:18}>",
        "{secret}=<{mixed:11}#>",
        "{secret}: <{word}##>",
        "{secret}: '<{mixed:31}#>'",
        "{word}_{secret} = <{hex:32}>",
        "{secret} <{mixed:23}#>",
        '{secret} = "<{code:40}>"',
        "password: <{word}>",
        "<AKIA{code:15}#>",
        "<AKIA{code:15}#>",
        "<ghp_{mixed:35}#>",
        "<sk-{mixed:31}#>",
    ],
}
NON_PII_TEMPLATES = (
    "#|##|###|19##|20##|#####|######|#.#|#.#.#|##.##|#,###|#,###,###|$###.##|##%|##:##|##:##:##|"
    "19##-19##|##-##|#/#|##th|20##-0#-1#|0#/2#/20##|1#.0#.20##|{month} 1#, 20##|2# {month} 20##|"
    "# {month} 19##|{public} #|{public} #.#|{public} {hex:40}|{public}: {hex:32}|{public} {hex:7}|"
    "{public} #########|{public} 978-#-###-#####-#|{caps:2} {caps:2}-{caps:2} #.#|{caps:1}#|"
    "{Word} {Word}, {public} #|{Word} #|## {Word}|### {Word} {Word}|{Word}-#.#|{word}#|{caps:3}-##|"
    "## ## ### #|#### ####|###.##.###.##|##.###.#.###|{word}.##@{word}#.{word}.{word}|@{word}|"
    "{word}@{word}.{word}|{secret} {word} ##|{secret} {word}|{call} {word} #|{bank} {word} 20##|"
    "{birth} {word} 19##|at #|{word} at {word}|{given}|{given} {word}|{word} = ##|{word}={word}#"
).split("|")
PII_KINDS = tuple(TEMPLATES)


def generate_example_texts(
    count: int = 1200, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield short synthetic texts, each paired with its PII spans."""
    rng = random.Random(seed)
    pii_templates = [
        (kind, template)
        for kind, templates in TEMPLATES.items()
        for template in templates
    ]
    for _ in range(count):
        text, spans = _random_context(rng), []
        for _ in range(2):
            if rng.random() < 0.45:
                text += _fill_template(rng.choice(NON_PII_TEMPLATES), rng)
            else:
                kind, template = rng.choice(pii_templates)
                prefix, entity, suffix = (
                    _fill_template(part, rng) for part in re.split("[<>]", template)
                )
                spans.append(
                    Span(kind, len(text + prefix), len(text + prefix + entity))
                )
                text += prefix + entity + suffix
            text += rng.choice([" ", " ", " ", " ", ", ", ". ", ".\n", "! ", ") "])
            text += _random_context(
                rng, capital=not text.endswith(" ") or text[-2] in ".!"
            )
        yield text, spans


def _random_context(rng: random.Random, capital: bool = True) -> str:
    words = generate_filler_text(rng, 0, 2)
    words = words.capitalize() if capital and rng.random() < 0.5 else words
    return words and words + rng.choice([" ", " ", " ", " ", ", ", ". ", ": "])


def _fill_template(template: str, rng: random.Random) -> str:
    def expand_placeholder(match: re.Match) -> str:
        name, length = match.groups()
        if name is None:
            return rng.choice(string.digits)
        if length:
            return "".join(rng.choices(ALPHABETS[name], k=int(length)))
        if name.lower() == "word":
            return (
                generate_filler_text(rng, 1, 1).capitalize()
                if name == "Word"
                else generate_filler_text(rng, 1, 1)
            )
        word = rng.choice(LEXICON[name].split())
        return rng.choice([word, word, word.capitalize()])

    return re.sub(r"#|\{(\w+)(?::(\d+))?\}", expand_placeholder, template)
