"""Finding credentials in text: known forms, and strings that nothing around them explains.

Passwords and keys of no known form stand out by their novelty: compressed after the text
around them, with a dictionary of common identifiers, an ordinary name costs a few bytes
and a random string almost all of its own, also where it stands twice. Such strings are reported when a word like
"key" or "auth" comes shortly before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

LEAST_CHARS = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_CHARS},}}")
CONTEXT = re.compile(r"key|auth|credential|passphrase|pwd|private|bearer|signature|salt|secret|token|passw", re.IGNORECASE)
CONTEXT_CHARS = 48
AROUND_CHARS = 512
NOVEL_BYTES = 0.85
IDENTIFIERS = """
access account action address admin algorithm application argument array async attribute author authorization await
base64 boolean buffer build button bytes cache callback category certificate channel char class client code column
command comment commit component config connection const constructor container content context controller cookie count
create credential current customer data database date debug default delete description destination device dictionary
directory document domain download double element email enabled encoding endpoint environment error event exception
export extends factory false field file filter final float folder format function generate global group handler hash
header height host html http https identifier image implements import index info input insert instance integer interface
item json key label language length level library limit link list listener load local location login logout long manager
map master message meta method model module name namespace null number object offset option order output override package
page parameter parent password path pattern payload permission placeholder platform plugin pointer policy position prefix
primary private process product profile project property protected protocol provider proxy public publish query queue
random read record redirect reference region register release remote remove render repository request require resource
response result return role root route sample schedule schema scope search secret section select self sequence server
service session setting signature size source stack start state static status storage stream string struct style submit
suffix summary switch system table target task template test text thread time timestamp title token total transaction
true type undefined unique update upload user username uuid valid value variable vector vendor version view virtual
visible void warning width window worker write your example changeme abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ
0123456789 1234567890
"""


class Novelty:
    """Compressed size of a string after its surroundings, primed with common identifiers."""

    def __init__(self) -> None:
        words = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=9, dict_data=words, write_content_size=False)

    def cost(self, around: str, string: str) -> int:
        """Bytes that ``string`` adds to the compressed text around it."""
        before, own = around.encode(), string.encode()
        return len(self.compressor.compress(before + own)) - len(self.compressor.compress(before))


def known_forms(text: str) -> Iterator[tuple[str, int, int]]:
    """Assigned passwords and keys, cloud access keys and long hexadecimal strings."""
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        for m in ASSIGN.finditer(text):
            if len(m[2]) >= 8:
                yield "assign", m.start(), m.end()
    for m in ACCESS.finditer(text):
        if len(m[0]) >= 16:
            yield "access", m.start(), m.end()
    for m in HEX.finditer(text):
        yield "hex", m.start(), m.end()


def surroundings(text: str, start: int, end: int) -> str:
    """The text around a string, with blanks for other copies of it or of a value it assigns."""
    string, reach = text[start:end], AROUND_CHARS + end - start  # far enough to see copies whole
    before, after = text[max(0, start - reach):start], text[end:end + reach]
    for copy in (string, *(part for part in string.split("=") if len(part) >= LEAST_CHARS)):
        before, after = (side.replace(copy, " " * len(copy)) for side in (before, after))
    return before[-AROUND_CHARS:] + after[:AROUND_CHARS]


def secret_spans(text: str, novelty: Novelty) -> list[tuple[str, int, int]]:
    """All findings as (kind, start, end), by start, then in the order of ``KINDS``."""
    spans = list(known_forms(text))
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        if (re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]) and CONTEXT.search(text, max(0, start - CONTEXT_CHARS), start)
                and not any(a < end and start < b for _, a, b in spans)):
            if novelty.cost(surroundings(text, start, end), m[0]) >= NOVEL_BYTES * len(m[0]):
                spans.append(("novel", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(text: Column | str) -> Column:
    """Secrets in a text, as an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    Kinds: ``assign`` is a password, secret, token or API key with a value of 8 or more
    characters, from the name to the end of the value; ``access`` an access key id;
    ``hex`` 32 or more lower-case hexadecimal digits; ``novel`` a string of 16 or more
    characters in a sensitive context that does not compress. Whole texts are read; a
    null or empty text has no secret.
    """
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]

    @F.arrow_udf("array<struct<kind:string, start:long, end:long>>")
    def find(texts: pa.Array) -> pa.Array:
        novelty = Novelty()
        found = [[dict(zip(("kind", "start", "end"), s)) for s in secret_spans(t.as_py() or "", novelty)] for t in texts]
        return pa.array(found, pa.list_(pa.struct(fields)))

    return find(F.col(text) if isinstance(text, str) else text)
