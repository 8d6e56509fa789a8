"""Synthetic training data for the default tagger. All names, numbers and keys are fake.

Names and filler words are built from random syllables, so the tagger learns context and word shape
instead of memorizing names.
"""

import re
import string
from random import Random

from ultralake.llm.pii_patterns import Span

# {full}, {given} and {family} refer to the same person's name. {word}, {Word} and {number} are
# non-PII filler.
_INTRODUCTION_TEMPLATES = (
    *(
        f"{{word}} {title} {{family}} {{word}}"
        for title in "Mr Mr. Mrs Mrs. Ms Ms. Miss".split()
    ),
    *(
        f"{title} {{full}} {{word}}"
        for title in "Mr. Mrs. Ms. Dr Dr. Prof. Professor".split()
    ),
    *(
        f"{{word}} {title} {{family}}"
        for title in "Dr. Herr Frau Monsieur Madame Señor Señora".split()
    ),
    "My name is {full}",
    "Her name is {given} and {word}",
    "His name was {full}",
    "Name: {full}",
    "Dear {given},",
    "Dear {full},",
    "Sincerely, {full}",
    "Kind regards, {full}",
    "Please contact {full} {word}",
    "Patient {full} {word}",
    "Written by {full}",
    "Signed by {full}",
    "Mein Name ist {full}",
    "Je m'appelle {full}",
    "Me llamo {full}",
)
_MENTION_TEMPLATES = (
    "{family} {word} {word}",
    "{Word} {word} {family} {word}",
    "{Word} {word} {full}",
    "{Word} {word}, {given} {word}",
    "{Word} {word} {family}'s {word}",
)
_DETAIL_TEMPLATES = (
    *(
        f"{cue} {{contact}} {{word}}"
        for cue in ("Call", "Call me at", "Phone:", "Tel.", "Fax:")
    ),
    *(
        f"{cue} {{contact}}"
        for cue in ("Mobile:", "Telefon:", "Téléphone:", "Teléfono:")
    ),
    *(
        f"{cue} {{account}}"
        for cue in ("Account", "Account number:", "IBAN", "SSN:", "Card")
    ),
    "{Word} {word} {account} {word}",
    "{Word} {account} {word} {word}",
    "{Word} {word} {secret} {word}",
    *(
        f'{cue} = "{{secret}}"'
        for cue in ("API_KEY", "api_key", "secret", "token", "access_token")
    ),
    *(
        f"{cue} {{secret}}"
        for cue in ("Password:", "The password is", "Bearer", "Secret key:")
    ),
)
_NEGATIVE_TEMPLATES = (
    *["{Word} {word} {word} {word}"] * 6,
    "{Word} {word}, {word}",
    "{Word}",
    "{Word}. {Word}. {Word}",
    "{Word} {word} {Word} {word}",
    "{Word} {word} {Word} {Word} {word}",
    "{Word} {Word} {Word} {Word}",
    "{Word} | {word} | {Word} | {Word}",
    *(
        f"{{Word}} {{word}} {stopword} {{Word}} {{word}}"
        for stopword in ("is", "was", "ist", "by")
    ),
    *(
        f"{{Word}} {stopword} {{word}} {{Word}}"
        for stopword in ("is", "was", "ist", "by")
    ),
    "{Word} {word}, {Word} {word}",
    "{Word} {word} {number} {word}",
    "{Word} {word} {number} {number}",
    "{Word} {Word}, Version {number}",
    "Order {number} {word}",
)
# Format symbols: 9 = digit, A = uppercase letter, x = hex digit, z = any alphanumeric character.
_FORMATS = {
    "contact": (
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "09999 999999",
        "09 99 99 99 99",
    ),
    "account": (
        "9" * 16,
        "9" * 16,
        "9999-9999-9999-9999",
        "999-99-9999",
        "AA" + "9" * 20,
    ),
    "secret": (
        "x" * 32,
        "x" * 40,
        "z" * 36,
        "z" * 24,
        "z" * 11 + "9",
        "AAAAAA9AAA9AAAAAA9AA",
    ),
    "number": (
        "9",
        "99",
        "999",
        "1999",
        "9.9",
        "9.9.9",
        "99.99",
        "99999",
        "2099-09-19",
        "9,999",
    ),
}
_ALPHABETS = {
    "9": string.digits,
    "A": string.ascii_uppercase,
    "x": string.hexdigits[:16],
    "z": string.ascii_letters + string.digits,
}
_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
_SENTENCE_ENDINGS = ". ", ". ", ".\n", "! ", "? "
_FUNCTION_WORDS = (
    "the of and to in is was by at a for with it as de la le el der die und".split()
)


def generate_annotated_examples(
    count: int = 800, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate short texts annotated with person, contact, account and secret spans."""
    rng = Random(seed)
    return [_generate_example(rng) for _ in range(count)]


def generate_lower_case_examples(
    count: int = 200, seed: int = 1
) -> list[tuple[str, list[Span]]]:
    """Generate examples whose names and secrets contain no uppercase letters or digits.

    A quarter of them use a caseless script for names, with one character per syllable. Also adds
    negative examples in which a cue is not followed by an entity.
    """
    digits_to_letters = str.maketrans(string.digits, "ghijklmnop")
    syllable_to_cjk = {
        syllable: chr(0x4E00 + index) for index, syllable in enumerate(_SYLLABLES)
    }
    examples = []
    for example_index, (source_text, source_spans) in enumerate(
        generate_annotated_examples(count, seed)
    ):
        text, spans, prev_end = "", [], 0
        for kind, start, end in source_spans:
            value = source_text[start:end]
            if kind in ("person", "secret"):
                value = value.lower().translate(digits_to_letters)
            if kind == "person" and example_index % 4 == 0:
                value = re.sub(r"\w\w", lambda match: syllable_to_cjk[match[0]], value)
            text = text + source_text[prev_end:start] + value
            prev_end = end
            spans.append(Span(kind, len(text) - len(value), len(text)))
        text += source_text[prev_end:]
        examples.append((text.lower() if example_index % 2 else text, spans))
    cues = "The password is", "Her name is", "His name was"
    return examples + [
        (f"{cue} {word} one.", []) for cue in cues for word in _FUNCTION_WORDS
    ]


def _generate_example(rng: Random) -> tuple[str, list[Span]]:
    def generate_word(max_syllables: int = 4) -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, max_syllables)))

    given_name = generate_word().title()
    family_name = generate_word().title()
    names = {
        "given": given_name,
        "family": family_name,
        "full": f"{given_name} {family_name}",
    }
    vocabulary = [generate_word(limit) for limit in (3, 4, 4, 14) * 5] + rng.sample(
        _FUNCTION_WORDS, 10
    )
    sentences = rng.choices(_NEGATIVE_TEMPLATES, k=8) + rng.choices(
        _DETAIL_TEMPLATES, k=rng.randint(0, 2)
    )
    if rng.random() < 0.7:
        introduction = rng.choice(_INTRODUCTION_TEMPLATES)
        (name_slot,) = [
            f"{{{name}}}" for name in names if f"{{{name}}}" in introduction
        ]
        mentions = [
            mention
            for mention in _MENTION_TEMPLATES
            if name_slot == "{full}" or name_slot in mention
        ]
        sentences += [introduction, *rng.choices(mentions, k=rng.randint(0, 4))]
    if rng.random() < 0.15:
        sentences.append(
            rng.choice([" ", ". "]).join([rng.choice(vocabulary).title()] * 12)
        )
    rng.shuffle(sentences)

    use_uppercase = rng.random() < 0.1
    text, spans = "", []
    template = "".join(
        sentence + rng.choice(_SENTENCE_ENDINGS) for sentence in sentences
    )
    for literal, slot in re.findall(
        r"([^{]*)(?:\{(\w+)\}|$)", re.sub(",[.!?]", ",", template)
    ):
        text += literal
        if slot in _FORMATS:
            pattern = rng.choice(_FORMATS[slot])
            value = "".join(
                rng.choice(_ALPHABETS.get(symbol, symbol)) for symbol in pattern
            )
        else:
            word = rng.choice(vocabulary)
            value = (names | {"word": word, "Word": word.title(), "": ""})[slot]
        if slot in (*names, "contact", "account", "secret"):
            kind = "person" if slot in names else slot
            spans.append(Span(kind, len(text), len(text) + len(value)))
        text += value.upper() if use_uppercase or rng.random() < 0.03 else value
    return text, spans
