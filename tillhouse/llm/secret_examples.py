"""Generate synthetic training examples for the secret tagger, since corpora do not come with labelled secrets.

Randomly generated credentials and hard negatives are inserted into passages sampled from the corpus. None of
the generated values is real.
"""

import re
import string
from collections.abc import Iterator, Sequence
from random import Random
from typing import NamedTuple

# In a template, <x:8-12> expands to 8 to 12 random characters from alphabet x, and <word> to a corpus word.
_PLACEHOLDER_PATTERN = re.compile(r"<([Ww]ord|\w+(?=:))(?::(\d+)(?:-(\d+))?)?>")
_ALPHABETS = {
    "digit": string.digits,
    "lower": string.ascii_lowercase,
    "capital": string.ascii_uppercase,
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "upper": string.ascii_uppercase + string.digits,
    "base36": string.ascii_lowercase + string.digits,
    "base62": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "url64": string.ascii_letters + string.digits + "-_",
    "sign": "!@#$%&*_-",
    "padding": "=",
}
# Credential formats that count as secrets regardless of context.
_CREDENTIAL_TEMPLATES = (
    "AKIA<upper:16>",
    "ASIA<upper:16>",
    "AIza<url64:35>",
    "ghp_<base62:36>",
    "glpat-<url64:20>",
    "hf_<base62:34>",
    "sk-<base62:32-48>",
    "sk_live_<base62:24>",
    "xoxb-<digit:11-13>-<digit:11-13>-<base62:24>",
    "eyJ<url64:17-40>.eyJ<url64:20-70>.<url64:43>",
    "<hex:32-64>",
    "<HEX:32-64>",
    "<base62:24-48>",
    "<base64:40-88><padding:0-2>",
    "<lower:2-6>_<hex:32-40>",
    "<lower:2-6>_<base62:24-60>",
)
# A PEM private key is a block of base64 lines between a header and footer that name the key type.
_PRIVATE_KEY_TYPES = (
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "EC PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
)
_KEY_LINE = "<base64:64>\n"
_LAST_KEY_LINE = "<base64:2-62><padding:0-2>"
# Values that are identifiable as secrets only from their context.
_PASSWORD_TEMPLATES = (
    "<hex:12-24>",
    "<base36:8-20>",
    "<upper:8-20>",
    "<base62:8-20>",
    "<base64:16-32><padding:0-2>",
    "<word><digit:1-4><sign:1><word>",
    "<word><sign:1><word><digit:1-4>",
    "<lower:5-9><digit:1-4>",
    "<hex:8>-<hex:4>-<hex:4>-<hex:4>-<hex:12>",
)
_SECRET_NAMES = (
    "password passwd pwd pass passphrase secret token api_key apikey access_key secret_key private_key client_secret"
    " auth_token db_password credential x-api-key <word>Password <word>Secret <word>Token <word>_pwd <word>_pass"
).split()
_NON_SECRET_NAMES = "name user host port path id version title timeout color size url lang key type <word> <word>".split()
_ASSIGNMENT_TEMPLATES = (
    "{} {}",
    "{}={}",
    "{} = {}",
    "{}: {}",
    '{} = "{}"',
    "{}='{}'",
    '"{}": "{}",',
    "'{}' => '{}',",
    "--{} {}",
    "export {}={}",
    "<word>=<word>;{}={};",
    "https://<word>.example.com/<word>?{}={}",
    '<word>("{}", "{}")',
)
_CONTEXT_TEMPLATES = (
    "Authorization: Bearer {}",
    "Authorization: Basic {}",
    "curl -u <word>:{}",
    "IDENTIFIED BY '{}';",
    "<password>{}</password>",
    '<word>.setPassword("{}");',
    "<lower:4-8>://<word>:{}@<word>.example.com/<word>",
    "the password is {}",
    "my passphrase is {}",
)
_HARD_NEGATIVE_TEMPLATES = (
    "<word>",
    "<digit:1-6>",
    "<digit:8-19>",
    "<digit:4>-<digit:2>-<digit:2>T<digit:2>:<digit:2>:<digit:2>Z",
    "<digit:1-3>.<digit:1-3>.<digit:1-3>.<digit:1-3>",
    "v<digit:1>.<digit:1-2>.<digit:1-2>",
    "+<digit:1-2> (<digit:3>) <digit:3>-<digit:4>",
    "<word>.<digit:2>@<lower:4-6><digit:1>.example.com",
    "<word>@example.org",
    "https://<word>.example.net/<word>/<digit:2-6>.html",
    "/<word>/<word>/<word>_<digit:1-4>.txt",
    "<word>_<word>_<word>",
    "<word>-<word>-<word>",
    "<word><word><word><word>",
    "get<Word><Word><Word>()",
    "<lower:2-6><digit:1-3>",
    "#<hex:6>",
    "<Word><digit:1-3><Word>",
    "<capital:2-5><digit:1-4><Word>",
    "<lower:2-4><digit:1-2><lower:1-3><digit:0-2>",
    "0x<hex:4-16>",
    "<hex:7-12>",
    "<upper:5-12>",
    "<word>.<hex:8>.js",
    "https://<word>.example.net/<base62:6-11>",
    "https://<word>.example.net/<word>?<lower:1-2>=<base62:6-11>",
    "<hex:8>-<hex:4>-<hex:4>-<hex:4>-<hex:12>",
)
# These parts are joined with separators to mimic file names, versions and catalogue numbers.
_NAME_PART_TEMPLATES = (
    "<word>",
    "<lower:2-6>",
    "<capital:2-4>",
    "<digit:1-8>",
    "<digit:1-4>",
    "<lower:1-4><digit:1-5>",
)
_DUMMY_VALUES = (
    "null",
    "None",
    "true",
    "$<word>",
    "********",
    "required",
    "<digit:1-4>",
)
# Sampling weight of each insertion type.
_INSERTION_WEIGHTS = {
    "bare": 6,
    "assigned": 8,
    "other": 4,
    "key": 1,
    "look-alike": 10,
    "setting": 6,
    "mention": 4,
}
_PASSAGE_WORDS = 24
_DIGIT = re.compile("[0-9]")
_LETTER = re.compile("[A-Za-z]")


class TrainingExample(NamedTuple):
    """A text and the code point ranges of its secrets."""

    text: str
    secrets: list[tuple[int, int]]


def generate_synthetic_examples(
    texts: Sequence[str], count: int, seed: int
) -> Iterator[TrainingExample]:
    """Yield ``count`` short passages sampled from ``texts``, each with one to three secrets or hard negatives."""
    rng = Random(seed)
    word_lists = [words for text in texts if (words := _extract_safe_words(text))] or [
        ["some ", "plain ", "text "]
    ]
    for _ in range(count):
        words = rng.choice(word_lists)
        insert_at = rng.randint(0, len(words))
        max_context = rng.choice([1, _PASSAGE_WORDS // 2, _PASSAGE_WORDS])
        text = (
            "".join(
                words[max(0, insert_at - rng.randint(0, max_context)) : insert_at]
            ).rstrip()
            + " "
        )
        secrets = []
        for _ in range(rng.choice([1, 1, 2, 3])):
            prefix, secret, suffix = (
                _fill_template(template, words, rng)
                for template in _sample_insertion_templates(rng)
            )
            if secret:
                secrets.append((len(text + prefix), len(text + prefix + secret)))
            text += (
                prefix + secret + suffix + rng.choice([" ", " ", " ", "\n", ". ", ", "])
            )
        yield TrainingExample(
            text + "".join(words[insert_at : insert_at + rng.randint(0, max_context)]),
            secrets,
        )


def _extract_safe_words(text: str) -> list[str]:
    """Split text into words, keeping trailing whitespace.

    Long words that mix letters and digits are dropped: they may be real secrets and must not be used as negatives.
    """
    words = re.findall(r"\S+\s*", text)
    return [
        word
        for word in words
        if not (len(word) > 8 and _DIGIT.search(word) and _LETTER.search(word))
    ]


def _sample_insertion_templates(rng: Random) -> tuple[str, str, str]:
    """Sample the (prefix, secret, suffix) templates for one insertion. The secret is empty for negative examples."""

    def sample_assignment(names: Sequence[str]) -> list[str]:
        name = rng.choice(names)
        return (
            rng.choice(_ASSIGNMENT_TEMPLATES)
            .format(name.upper() if rng.random() < 0.25 else name, "{}")
            .split("{}")
        )

    def sample_hard_negative() -> str:
        first, *others = rng.choices(_NAME_PART_TEMPLATES, k=rng.randint(2, 7))
        compound = first + "".join(rng.choice("-_./:") + part for part in others)
        return compound if rng.random() < 0.2 else rng.choice(_HARD_NEGATIVE_TEMPLATES)

    match rng.choices(list(_INSERTION_WEIGHTS), list(_INSERTION_WEIGHTS.values()))[0]:
        case "bare":
            return "", rng.choice(_CREDENTIAL_TEMPLATES), ""
        case "assigned":
            prefix, suffix = sample_assignment(_SECRET_NAMES)
            return (
                prefix,
                rng.choice(
                    rng.choice(
                        [
                            _CREDENTIAL_TEMPLATES,
                            _PASSWORD_TEMPLATES,
                            _PASSWORD_TEMPLATES,
                        ]
                    )
                ),
                suffix,
            )
        case "other":
            prefix, suffix = rng.choice(_CONTEXT_TEMPLATES).split("{}")
            return prefix, rng.choice(_PASSWORD_TEMPLATES), suffix
        case "key":
            key_type = rng.choice(_PRIVATE_KEY_TYPES)
            lines = _KEY_LINE * rng.randint(1, 3) + _LAST_KEY_LINE
            return f"-----BEGIN {key_type}-----\n", lines, f"\n-----END {key_type}-----"
        case "look-alike":
            return sample_hard_negative(), "", ""
        case "setting":
            return (
                sample_hard_negative().join(sample_assignment(_NON_SECRET_NAMES)),
                "",
                "",
            )
        case _:
            dummy_assignment = rng.choice(_DUMMY_VALUES).join(
                sample_assignment(_SECRET_NAMES)
            )
            return (
                rng.choice(
                    [
                        dummy_assignment,
                        rng.choice(_SECRET_NAMES),
                        "the password is <word>",
                    ]
                ),
                "",
                "",
            )


def _fill_template(template: str, words: Sequence[str], rng: Random) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        kind, min_length, max_length = placeholder.groups()
        if kind in _ALPHABETS:
            return "".join(
                rng.choices(
                    _ALPHABETS[kind],
                    k=rng.randint(int(min_length), int(max_length or min_length)),
                )
            )
        word = "".join(filter(str.isalpha, rng.choice(words))) or "item"
        return word.lower() if kind == "word" else word.capitalize()

    return _PLACEHOLDER_PATTERN.sub(expand_placeholder, template)
