"""Generate synthetic annotated texts for training the PII tagger when no hand-labeled data is available.

All names, addresses, dates and secrets are generated by rules. They are embedded in random filler text, so that the
tagger learns from context cues and repeated mentions, and treats unknown words as non-PII.
"""

from __future__ import annotations

import random
import re
import string

from holdercheck.llm.skip_chain import Span

NUM_EXAMPLES = 4_000

# Common first names in English, French, German, Spanish and Portuguese.
FIRST_NAMES = """
    Alice Ana Andrew Anna Antonio Barbara Bob Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily Emma
    Francisco George Hans Helen Isabel James Jane Javier Jean Jennifer Jessica João John José Joseph Juan Julia Karen
    Klaus Laura Linda Lucas Luis Manuel Maria Marie Martin Mary Matthew Michael Miguel Nicolas Olivia Patricia Paul
    Pedro Peter Pierre Richard Robert Sarah Sophie Stefan Susan Thomas Ursula William
""".split()

MONTHS = "January February March April May June July August September October November December".split()
STREET_SUFFIXES = "Street Avenue Road Lane Drive Boulevard St Ave Rd".split()
STREET_PREFIXES = "Rue Calle Avenida Rua".split()

# Context phrases that precede a mention, by entity type.
CUES = {
    "name": [
        *"Mr. Mrs. Ms. Miss Dr. Prof. Herr Frau Monsieur Madame Mme Señor Señora Sr. Sra. Dear".split(),
        *[
            "my name is",
            "Name:",
            "named",
            "signed",
            "Regards,",
            "Sincerely,",
            "patient",
            "Author:",
            "written by",
        ],
    ],
    "address": [
        "lives at",
        "Address:",
        "ship to",
        "located at",
        "habite",
        "vive en",
        "at",
        "to",
        "in",
        "",
    ],
    "birth_date": [
        "born",
        "born on",
        "date of birth:",
        "DOB:",
        "birthday",
        "geboren am",
        "né le",
        "nacido el",
    ],
    "secret": [
        f"{keyword}{separator}"
        for keyword in "token password secret api_key apikey access_token key passwd pwd".split()
        for separator in (" = ", "=", ": ", " is ")
    ],
}

# Cues strong enough to identify a mention with no uppercase letters or digits. Other cues may precede ordinary words.
UNAMBIGUOUS_CUES = {
    "name": [*"Mr. Mrs. Ms. Dr. Prof. Name: Author:".split(), *["my name is"] * 3],
    "secret": [cue for cue in CUES["secret"] if not cue.endswith(" is ")],
}
AMBIGUOUS_CUES = [
    cue.strip()
    for entity_type, cues in CUES.items()
    for cue in cues
    if cue and cue not in UNAMBIGUOUS_CUES.get(entity_type, ())
]

CASELESS_SCRIPTS = [
    "山川木本林森石村井上",
    "ابتجحدرسعكلمن",
    "אבגדהוזחטילמ",
    "कगचजतदनपमरलस",
    "김이박최정민서준",
]

FUNCTION_WORDS = """
    the of and to a in is was that it for on with as by at from this be are my we i you he she they not or an
    le la les de des du et un une en der die das und ein am zu el los que y
""".split()

# Include some words from cues and mentions, since they also occur in ordinary text.
COMMON_WORDS = [
    *FUNCTION_WORDS,
    *"date drive key lives located march may road ship st street written".split(),
]


class _ExampleGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def word(self) -> str:
        return "".join(
            self.random.choices("aeioubcdfghklmnprstvéü", k=self.random.randint(3, 9))
        )

    def caseless(self) -> str:
        return "".join(
            self.random.choices(
                self.random.choice(CASELESS_SCRIPTS), k=self.random.randint(2, 6)
            )
        )

    def date(self) -> str:
        day = self.random.randint(1, 28)
        month = self.random.randint(1, 12)
        year = self.random.randint(1930, 2020)
        long_formats = [
            f"{day} {MONTHS[month - 1]} {year}",
            f"{MONTHS[month - 1]} {day}, {year}",
        ]
        return self.random.choice(
            [*long_formats, f"{year}-{month:02}-{day:02}", f"{day}/{month}/{year}"]
        )

    def address(self) -> str:
        number = self.random.randint(1, 1500)
        street = self.word().title()
        choice = self.random.choice
        suffixed_address = f"{number} {street} {choice(STREET_SUFFIXES)}"
        prefixed_street = f"{choice(STREET_PREFIXES)} {street}"
        return choice(
            [
                suffixed_address,
                suffixed_address,
                f"{number} {prefixed_street}",
                f"{prefixed_street} {number}",
            ]
        )

    def code(self) -> str:
        alphabet = self.random.choice(
            [string.hexdigits[:16], string.ascii_letters + string.digits]
        )
        return (
            "".join(
                self.random.choices(alphabet, k=self.random.choice([8, 12, 24, 38]))
            )
            + "a7"
        )

    def capitalised(self) -> str:
        letter = self.random.choice(string.ascii_lowercase)
        function_word = self.random.choice(FUNCTION_WORDS)
        return self.random.choices([self.word(), function_word, letter], [6, 2, 1])[
            0
        ].title()

    def harmless(self) -> str:
        """Generate a hard negative that resembles a mention, such as a place, all-caps text, number, date or checksum."""
        title_word = self.capitalised()
        count = self.random.randint(1, 6)
        generators = [
            lambda: title_word,
            lambda: title_word.upper(),
            lambda: f"{self.word().upper()} {title_word}",
            lambda: f"{title_word} {self.word().title()}",
            lambda: self.random.choice([" ", ", ", ". "]).join([title_word] * count),
            lambda: " ".join(
                self.capitalised().upper() + self.random.choice(["", "!!"])
                for _ in range(count)
            ),
            lambda: str(self.random.randrange(10 ** self.random.choice([1, 3, 4, 16]))),
            lambda: f"{count} {title_word}",
            lambda: f"{self.random.choice(AMBIGUOUS_CUES)} {self.word()}",
            lambda: " ".join(self.caseless() for _ in range(count)),
            lambda: self.random.choice([" | ", " * ", ", ", "\n"]).join(
                self.word() for _ in range(count)
            ),
            self.date,
            self.code,
        ]
        return self.random.choice(generators)()

    def prose(self) -> str:
        generators = [
            lambda: self.random.choice(COMMON_WORDS),
            self.word,
            self.harmless,
        ]
        return " ".join(
            generator()
            for generator in self.random.choices(
                generators, [5, 4, 1], k=self.random.randint(0, 4)
            )
        )

    def mentions(self) -> list[tuple[str, str, str | None]]:
        """Generate the ``(cue, text, entity_type)`` mentions for one example. Names and places may repeat without a cue."""
        choice = self.random.choice
        surname = self.word().title()
        place = self.capitalised()
        mentions = [
            ("", choice([place, place, place.upper()]), None)
            for _ in range(choice([0, 1, 2, 3, 6, 16]))
        ]
        entity_type = choice(["name", "name", "name", *CUES])
        is_uncased = self.random.random() < 0.25
        if entity_type == "name" and is_uncased:
            first_name, last_name = choice(
                [
                    [choice(FIRST_NAMES).lower(), surname.lower()],
                    [self.caseless(), self.caseless()],
                ]
            )
            mentions.append(
                (
                    f"{choice(UNAMBIGUOUS_CUES[entity_type])} ",
                    choice([f"{first_name} {last_name}", last_name]),
                    entity_type,
                )
            )
        elif entity_type == "secret" and is_uncased:
            mentions.append(
                (
                    choice(UNAMBIGUOUS_CUES[entity_type]) + choice(["", '"']),
                    self.word() + self.word(),
                    entity_type,
                )
            )
        elif entity_type == "name":
            full_name = f"{choice(FIRST_NAMES)} {surname}"
            unknown_name = f"{self.word().title()} {surname}"
            mentions.append(
                choice(
                    [
                        ("", full_name, entity_type),
                        (
                            f"{choice(CUES[entity_type])} ",
                            choice([full_name, unknown_name, surname]),
                            entity_type,
                        ),
                    ]
                )
            )
            surname_variants = [
                surname,
                surname,
                surname,
                f"{surname}'s",
                surname.upper(),
            ]
            mentions += [
                ("", choice(surname_variants), entity_type)
                for _ in range(choice([0, 0, 1, 2, 3, 4]))
            ]
        elif entity_type == "secret":
            mentions.append(
                (
                    choice(CUES[entity_type]) + choice(["", '"']),
                    self.code(),
                    entity_type,
                )
            )
        elif entity_type:
            mention = self.address() if entity_type == "address" else self.date()
            mentions.append(
                (
                    f"{choice(CUES[entity_type])} ",
                    mention.lower() if is_uncased else mention,
                    entity_type,
                )
            )
        return self.random.sample(mentions, len(mentions))

    def example(self) -> tuple[str, list[Span]]:
        text, spans = "", []
        for cue, mention, entity_type in self.mentions():
            text += re.sub(
                r"^\w", lambda match: match[0].upper(), f"{self.prose()} {cue}".lstrip()
            )
            if entity_type:
                spans.append((entity_type, len(text), len(text) + len(mention)))
            closing_punctuation = (
                '"' if cue.endswith('"') else self.random.choice(["", "", "", ","])
            )
            next_word = self.random.choice(
                ["", self.word(), self.random.choice(COMMON_WORDS)]
            )
            trailing_text = next_word and f"{next_word} {self.prose()}"
            text += f"{mention}{closing_punctuation} {trailing_text}".rstrip(
                " ,"
            ) + self.random.choice([". ", ". ", ".\n", "\n", "! "])
        return text, spans


def generate_synthetic_examples(
    count: int = NUM_EXAMPLES, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate ``count`` texts with their ``(entity_type, start, end)`` spans. Output is deterministic for a given seed."""
    generator = _ExampleGenerator(seed)
    return [generator.example() for _ in range(count)]
