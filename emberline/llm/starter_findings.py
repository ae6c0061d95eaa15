"""Synthetic labeled findings for training a secret detector until reviewed findings are available.

Every value is random text formatted like a credential or a benign look-alike. None is a real credential.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Sequence
from random import Random
from typing import TypeVar

from emberline.llm.char_net import Snippet

Made = TypeVar("Made")

_ALPHANUMERIC = string.ascii_letters + string.digits
_URL_SAFE = _ALPHANUMERIC + "-_"
_HEX = "0123456789abcdef"
# Publicly documented access token prefixes.
_TOKEN_PREFIXES = (
    "ghp_",
    "gho_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "rk_live_",
    "sk-",
    "AIza",
    "npm_",
    "hf_",
)
# Config keys that typically hold credentials, followed by keys that typically do not.
_SECRET_NAMES = """password passwd pwd pass db_pass passphrase secret client_secret token auth_token api_key apikey
    access_key private_key signing_key credential auth""".split()
_NON_SECRET_NAMES = """id request_id order_no commit sha256 checksum etag version path file url host date name class title
    user email phone license note""".split()
_PLACEHOLDERS = (
    "your_api_key_here",
    "${API_TOKEN}",
    "$DB_PASSWORD",
    "xxxxxxxxxxxx",
    "********",
    "[REDACTED]",
)
_ASSIGNMENTS = (
    ("=", ""),
    (": ", ""),
    (" = ", ""),
    (' = "', '"'),
    ("='", "'"),
    ('": "', '",'),
)
_SYLLABLES = "th er on an re he in ed nd ha at en es or ti st ing tion ble ly que ado ich sch ung é ñ ü la co".split()


def generate_synthetic_findings(
    count: int = 12_000, seed: int = 0
) -> tuple[list[Snippet], list[bool]]:
    """Return ``count`` snippets and labels indicating which are secrets (two in every five)."""
    generator = _SnippetGenerator(seed)
    labels = [i % 5 < 2 for i in range(count)]
    return [
        generator.in_prose(generator.secret() if label else generator.look_alike())
        for label in labels
    ], labels


class _SnippetGenerator(Random):
    def one_of(self, *factories: Callable[[], Made]) -> Made:
        return self.choice(factories)()

    def text(self, alphabet: Sequence[str], min_length: int, max_length: int) -> str:
        return "".join(self.choices(alphabet, k=self.randint(min_length, max_length)))

    def words(self, min_words: int, max_words: int, plain: bool = True) -> list[str]:
        syllables = [
            syllable for syllable in _SYLLABLES if syllable.isascii() or not plain
        ]
        syllables += [
            self.choice("bcdfghklmnprstvwz") + self.choice("aeiouy") for _ in range(12)
        ]
        return [
            self.text(syllables, 1, 4)
            for _ in range(self.randint(min_words, max_words))
        ]

    def in_prose(self, snippet: Snippet) -> Snippet:
        separator = self.choice(
            [
                " ",
                " ",
                " ",
                ", ",
                ". ",
                "\n",
                " | ",
                self.choice(string.punctuation) * 3 + " ",
            ]
        )
        before, after = (
            separator.join(["", *self.words(0, 5, plain=False), ""]) for _ in range(2)
        )
        before = self.choice([before, before, before.title(), before.upper(), ""])
        return Snippet(
            before + snippet.before,
            snippet.candidate,
            snippet.after + self.choice([after, after, ""]),
        )

    def assigned(self, names: list[str], value: str) -> Snippet:
        name, (opening, closing) = self.choice(names), self.choice(_ASSIGNMENTS)
        return Snippet(
            self.choice([name, name, name.upper(), name.title()]) + opening,
            value,
            closing,
        )

    def opaque(self) -> str:
        """Generate a value that is a secret regardless of context."""
        return self.one_of(
            lambda: self.choice(_TOKEN_PREFIXES) + self.text(_ALPHANUMERIC, 20, 40),
            lambda: ".".join(
                [
                    "eyJ" + self.text(_URL_SAFE, 16, 30),
                    "eyJ" + self.text(_URL_SAFE, 20, 40),
                ]
            ),
            lambda: self.text(_ALPHANUMERIC + "+/", 24, 60) + self.text("=", 0, 2),
            lambda: self.text(_ALPHANUMERIC, 20, 48),
            lambda: self.choice(["AKIA", "ASIA"])
            + self.text(string.ascii_uppercase + string.digits, 16, 16),
        )

    def ambiguous(self) -> str:
        """Generate a hex string or UUID, which is a secret only in certain contexts."""
        return self.choice(
            [self.text(_HEX, 16, 48), str(uuid.UUID(int=self.getrandbits(128)))]
        )

    def password(self) -> str:
        memorable = (
            "".join(self.words(1, 2)).title()
            + self.text(string.digits, 2, 4)
            + self.text("!#$%", 0, 1)
        )
        return self.choice([memorable, self.text(_ALPHANUMERIC + "!#$%&*", 8, 20)])

    def harmless(self) -> str:
        words = self.words(2, 5)
        numbers = [self.text(string.digits, 1, 4) for _ in range(self.randint(3, 4))]
        return self.one_of(
            lambda: words[0]
            + "".join(map(str.title, words[1:]))
            + self.text(string.digits, 0, 2),
            lambda: self.choice([str.lower, str.upper, str.title])(
                self.choice("_-.").join([*words, numbers[0]])
            ),
            lambda: "/"
            + "/".join(words)
            + self.choice([".html", "/v2", f"/{numbers[0]}", ""]),
            lambda: f"//{words[0]}.example.com/{words[1]}/{numbers[0]}"
            + self.choice(["", "?page=2&ref=x", "#top"]),
            lambda: f"{words[0]}{numbers[0][:2]}.example.{self.choice(['com', 'org', 'net'])}",
            lambda: self.choice(["", "", "+", "v"])
            + self.choice(["-", "."]).join(numbers),
            lambda: f"{words[0].title()}-{numbers[0][0]}.0"
            + self.choice(["", f"-{words[1]}"]),
            lambda: self.text(string.digits, 6, 20),
            lambda: "".join(words),
        )

    def secret(self) -> Snippet:
        user, host = self.words(2, 2)
        return self.one_of(
            lambda: Snippet("", self.opaque(), ""),
            lambda: self.assigned(_SECRET_NAMES + [user] * 8, self.opaque()),
            lambda: self.assigned(_SECRET_NAMES, self.ambiguous()),
            lambda: self.assigned(_SECRET_NAMES, self.password()),
            lambda: Snippet(
                "Authorization: Bearer ",
                self.choice([self.opaque(), self.ambiguous()]),
                "",
            ),
            lambda: Snippet(
                f"{self.choice(['postgres', 'mysql', 'https'])}://{user}:",
                self.password(),
                f"@{host}",
            ),
        )

    def look_alike(self) -> Snippet:
        before, after = self.choice(
            [("", "@mail"), (self.words(1, 1)[0] + "@", ""), ("https:", ""), ("(", ")")]
        )
        return self.one_of(
            lambda: Snippet("", self.harmless(), ""),
            lambda: Snippet(before, self.harmless(), after),
            lambda: self.assigned(
                _NON_SECRET_NAMES + self.words(9, 9), self.harmless()
            ),
            lambda: self.assigned(
                _NON_SECRET_NAMES + self.words(9, 9),
                "".join(self.words(2, 3, plain=False)),
            ),
            lambda: self.assigned(_NON_SECRET_NAMES[:7], self.ambiguous()),
            lambda: self.assigned(_SECRET_NAMES, self.choice(_PLACEHOLDERS)),
        )
