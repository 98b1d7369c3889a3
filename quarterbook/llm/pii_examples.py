"""Synthetic examples for training the PII tagger without annotated data.

Passages of real text are labelled by the validated patterns, and synthetic mentions are inserted between
their words: PII in formats that the patterns miss, and hard negatives that only resemble PII.
All names and numbers are randomly generated and are not taken from real people.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from random import Random

from quarterbook.llm.pii_patterns import Example, Span, is_card, find_pattern_spans

# (preceding context cue, value, entity type or None if the value is not PII)
Mention = tuple[str, str, str | None]

# Context cues that typically precede a name, phone number or card number, in four languages.
_NAME_CUES = (
    *(
        "Mr.",
        "Mrs.",
        "Ms.",
        "Dr.",
        "Prof.",
        "Mr",
        "Mrs",
        "my name is",
        "signed by",
        "Name:",
    ),
    *(
        "Herr",
        "Frau",
        "ich heiße",
        "Monsieur",
        "Madame",
        "je m'appelle",
        "Señor",
        "Señora",
        "Sra.",
        "me llamo",
    ),
)
_PHONE_CUES = (
    "phone:",
    "Tel.",
    "Tel:",
    "call me at",
    "Telefon:",
    "téléphone :",
    "teléfono:",
    "fax:",
)
_CARD_CUES = (
    "card number",
    "credit card",
    "Visa",
    "Mastercard",
    "Kreditkarte",
    "carte bancaire",
    "tarjeta",
)

# Given names common enough to be recognised without a cue.
_GIVEN_NAMES = (
    *(
        "Mary",
        "John",
        "James",
        "Michael",
        "David",
        "Robert",
        "William",
        "Jennifer",
        "Elizabeth",
        "Susan",
        "Sarah",
    ),
    *(
        "Jürgen",
        "Wolfgang",
        "Ursula",
        "Monika",
        "Pierre",
        "François",
        "Nathalie",
        "Sophie",
    ),
    *("José", "Javier", "Carlos", "María", "Lucía"),
)

# Number format templates, where # is a placeholder for any digit.
_PHONE_FORMATS = (
    "+# (###) ###-####",
    "+#-###-###-####",
    "+## ## #### ####",
    "(###) ###-####",
    "###-###-####",
)
_AMBIGUOUS_PHONE_FORMATS = (
    "0## #######",
    "0# ## ## ## ##",
    "### ### ###",
    "###-####",
    "##########",
)
_NON_PII_NUMBER_FORMATS = (
    "#.#",
    "#.#.#",
    "##.##.####",
    "####-##-##",
    "####",
    "##",
    "###",
    "#,###.##",
    "(####)",
    "+#",
    "##-##",
)

_PASSAGE_WORDS = 25


def generate_examples(
    texts: Sequence[str], num_examples: int, seed: int = 0
) -> list[Example]:
    """Generate labelled passages sampled from `texts`, falling back to random words if no text is usable."""
    random = Random(seed)
    tokenised_texts = [words for text in texts if len(words := text.split(" ")) >= 5]
    tokenised_texts = tokenised_texts or [
        [_generate_word(random) for _ in range(_PASSAGE_WORDS)] for _ in range(50)
    ]
    examples = []
    for words in random.choices(tokenised_texts, k=num_examples):
        start = random.randrange(max(1, len(words) - _PASSAGE_WORDS + 1))
        segments: list[Mention] = [
            ("", word, None)
            for word in words[start : start + _PASSAGE_WORDS]
            if len(word) < 100
        ]
        for generate_mentions in random.choices(
            [
                _generate_person_mentions,
                _generate_non_person_mentions,
                _generate_contact_mentions,
                _generate_hard_negatives,
            ],
            k=random.randrange(6),
        ):
            for mention in generate_mentions(random):
                segments.insert(random.randrange(len(segments) + 1), mention)
        # Include adjacent mentions: consecutive numbers merge into one match, which the patterns then reject.
        if random.random() < 0.2:
            insert_index = random.randrange(len(segments) + 1)
            segments[insert_index:insert_index] = _generate_contact_mentions(
                random
            ) + _generate_contact_mentions(random)
        examples.append(_assemble_example(segments))
    return examples


def _assemble_example(segments: Sequence[Mention]) -> Example:
    text, spans = "", []
    for cue, value, entity_type in segments:
        text += f"{cue} " if cue else ""
        if entity_type:
            spans.append(
                Span(
                    entity_type,
                    len(text),
                    len(text) + len(value.removesuffix("'s").rstrip(".,")),
                )
            )
        text += f"{value} "
    return text, find_pattern_spans(text) + spans


def _generate_word(random: Random) -> str:
    return "".join(
        random.choice("bdfgklmnprstvz") + random.choice("aeiou")
        for _ in range(random.randint(2, 5))
    )


def _number(random: Random, template: str) -> str:
    return "".join(
        random.choice(string.digits) if character == "#" else character
        for character in template
    )


def _generate_card_number(random: Random, valid: bool) -> str:
    payload = _number(random, "#" * random.choice([14, 15, 15, 15]))
    return payload + random.choice(
        [
            check_digit
            for check_digit in string.digits
            if is_card(payload + check_digit) == valid
        ]
    )


def _generate_trailing_punctuation(random: Random) -> str:
    return random.choice(["", "", "", ".", ","])


def _generate_recurring_mentions(
    random: Random, cue: str, first_word: str, entity_type: str | None
) -> list[Mention]:
    """Generate an initial mention of a capitalised word, plus up to three repeats in varying forms without a cue."""
    word = _generate_word(random).title()
    repeat_forms = random.choices(
        [word, word, f"{word},", f"{word}.", f"{word}'s", word.upper()],
        k=random.randrange(4),
    )
    return [
        (
            cue,
            f"{first_word} {word}{_generate_trailing_punctuation(random)}".lstrip(),
            entity_type,
        ),
        *(("", form, entity_type) for form in repeat_forms),
    ]


def _generate_person_mentions(random: Random) -> list[Mention]:
    cue = random.choice(_NAME_CUES)
    if random.random() < 0.4:
        return _generate_recurring_mentions(
            random, random.choice(["", "", cue]), random.choice(_GIVEN_NAMES), "name"
        )
    return _generate_recurring_mentions(
        random, cue, random.choice(["", _generate_word(random).title()]), "name"
    )


def _generate_non_person_mentions(random: Random) -> list[Mention]:
    """Generate negatives that look and recur like names, with no cue or a cue whose keyword is randomised."""
    cue = random.choice(_NAME_CUES)
    keyword = max(re.findall(r"\w+", cue), key=len)
    corrupted_cue = cue.replace(
        keyword,
        _generate_word(random).title() if keyword.istitle() else _generate_word(random),
    )
    return _generate_recurring_mentions(
        random,
        random.choice(["", corrupted_cue]),
        random.choice(["", _generate_word(random).title()]),
        None,
    )


def _generate_contact_mentions(random: Random) -> list[Mention]:
    user, host = _generate_word(random) + random.choice(
        ["", f".{_generate_word(random)}", _number(random, ".##")]
    ), _generate_word(random)
    cue, value, entity_type = random.choice(
        [
            ("", f"{user}@{host}.example", "email"),
            ("", f"{user} [at] {host} [dot] example", "email"),
            ("", ".".join(str(random.randrange(256)) for _ in range(4)), "ip"),
            ("", _generate_card_number(random, valid=True), "card"),
            (
                random.choice(_CARD_CUES),
                _generate_card_number(random, valid=False),
                "card",
            ),
            ("", _number(random, random.choice(_PHONE_FORMATS)), "phone"),
            (
                random.choice(_PHONE_CUES),
                _number(random, random.choice(_AMBIGUOUS_PHONE_FORMATS)),
                "phone",
            ),
        ]
    )
    return [(cue, value + _generate_trailing_punctuation(random), entity_type)]


def _generate_hard_negatives(random: Random) -> list[Mention]:
    """Generate text that resembles PII: headings, cues with no entity, and non-identifying numbers and codes."""
    heading = " ".join(
        _generate_word(random).title() + _generate_trailing_punctuation(random)
        for _ in range(random.randint(1, 3))
    )
    invalid_ip_parts = [
        random.randrange(256, 1000),
        *(random.randrange(256) for _ in range(3)),
    ]
    values = random.choice(
        [
            [" ".join([heading] * random.randint(1, 6))],
            [
                f"{random.choice(_NAME_CUES + _PHONE_CUES + _CARD_CUES)} {_generate_word(random)}"
            ],
            [
                f"{_generate_word(random)}{random.choice('=./-_')}{random.choice([_generate_word(random), random.randbytes(9).hex()])}"
            ],
            [_generate_card_number(random, valid=False)],
            [".".join(map(str, random.sample(invalid_ip_parts, 4)))],
            [
                _number(random, template)
                for template in random.choices(_NON_PII_NUMBER_FORMATS, k=2)
            ],
            [_number(random, random.choice(_AMBIGUOUS_PHONE_FORMATS))],
        ]
    )
    return [
        ("", value + _generate_trailing_punctuation(random), None) for value in values
    ]
