"""Replace personal data and credentials by made-up values of the same kind.

Every entity gets a surrogate drawn from a secret key and the entity itself, so that it is
the same wherever the entity occurs, in any spelling (letter case, separators).  Surrogates
keep the type and format: digits stay digits, letters keep their case and script, addresses
stay valid addresses, card numbers keep a valid check digit, and given names become names of
the same gender and script.

Different entities must stay different.  The distinct entities of the corpus are gathered,
and those whose surrogate equals another's, or a real entity, draw again until none does.
Later draws get longer, so that there is always room, however many values of a kind occur.
Only these few are then looked up; all others follow from the key.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.config import new_work_dir
from cinelake.llm.columns import carried
from cinelake.llm.words import bounded

# Given names by (script, gender); honorifics tell the gender where a name alone does not.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Ana Anna Barbara Camille Carla Carmen Caroline Catherine Christine Clara Claudia Elena Elizabeth Emily "
        "Emma Eva Fatima Hannah Helen Ingrid Isabel Jennifer Jessica Julia Julie Karen Kate Katherine Laura Lena "
        "Linda Lisa Lucia Lucy Margaret Maria Marie Martha Mary Monika Nicole Nina Olivia Patricia Paula Petra Rachel "
        "Rebecca Rosa Ruth Sabine Sandra Sara Sarah Sofia Sophie Susan Teresa Ursula"
    ).split(),
    ("latin", "male"): (
        "Adam Albert Alexander Andreas Andrew Anthony Antonio Benjamin Bernd Carlos Charles Christian Christopher "
        "Daniel David Dieter Edward Felix Frank George Hans Henry Jack Jacob James Jan Jean John Jorge Joseph José "
        "Juan Jürgen Kevin Klaus Louis Lucas Luis Luke Manuel Mark Martin Matthew Max Michael Miguel Nicolas Oliver "
        "Pablo Patrick Paul Peter Philippe Pierre Richard Robert Simon Stefan Stephen Steven Thomas Tim Tobias Ulrich "
        "William Wolfgang"
    ).split(),
    ("cyrillic", "female"): "Анна Вера Дарья Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    ("cyrillic", "male"): "Алексей Андрей Борис Виктор Дмитрий Иван Максим Николай Павел Сергей".split(),
}
HONORIFICS = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа".split(),
    "male": "Mr Herr Monsieur Señor Sr Господин".split(),
    "unknown": "Dr Prof".split(),
}
GIVEN_ENDINGS = {
    ("latin", "female"): "a ina ella ia".split(),
    ("latin", "male"): "o us ander ric".split(),
    ("cyrillic", "female"): "а ина ия".split(),
    ("cyrillic", "male"): "ий слав он".split(),
}
SYLLABLES = {"latin": "ba den fel gar hol kem lin mor nas pel rov sten tam vik wel zor".split(), "cyrillic": "бар вел гор дол зим кор лет мир нов пол рос сам тор фед хар шин".split()}

_GENDER = {n: key for key, names in GIVEN_NAMES.items() for n in names}
_GAP = r"[\s.\-#*$%&|!/]{0,6}"
_SPACE = r"[ \xa0.\-/()]{0,3}"
# Numbers of digits after the country code, where a country has only one; the next number in the text is then told apart.
_PLANS = {8: "4[57]|65", 9: "3[134]|4[18]|61", 10: "[17]|44|5[27]|9[0-2]"}
_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|0?")
_PHONES = [
    rf"\+1{_GAP}\(?\d{{3}}\)?{_GAP}\d{{3}}{_GAP}\d{{4}}",
    *(rf"\+(?:{codes})(?: ?\(0\))?(?:{_SPACE}\d){{{n}}}" for n, codes in _PLANS.items()),
    rf"\+\d{{1,3}}{_GAP}\(?\d{{2,4}}\)?{_GAP}\d{{3}}{_GAP}\d{{4}}(?![ .\-/]?\d)",
    rf"(?:\+|00(?=[1-9]\d{{0,2}}[ .\-/(]))\d(?:{_SPACE}\d){{7,14}}",
    rf"(?:\(\d{{3}}\)|\d{{3}}-){_GAP}\d{{3}}{_GAP}\d{{4}}",
    r"\d{3}[ .]\d{3}[ .\-]\d{4}",
    r"0[1-9](?:[ .\-]\d\d){4}",
    rf"(?=(?:{_SPACE}\d){{9}})\(?0[1-9]\d{{0,3}}\)?[ .\-/]{{1,2}}\d{{3,8}}(?:[ .\-]\d{{2,8}}){{0,3}}",
]
_CAPITAL = r"[A-ZÀ-ÞА-ЯЁ][a-zß-ÿа-яё]+(?:-[A-ZÀ-ÞА-ЯЁ][a-zß-ÿа-яё]+)*"
_LINK = r"(?:(?:[A-ZÀ-ÞА-ЯЁ]\.|van|von|der|den|de|del|della|di|da|du|la|le|dos|zu|zur|zum|al|el|bin|ibn) )*"
_TITLES = "|".join(sorted((t for ts in HONORIFICS.values() for t in ts), key=len, reverse=True))
_KEY_START = "(?:sk|pk|ghp|xox[a-z]|AKIA)"
_NUMBERED = re.compile(
    "|".join(
        [
            r"(?<![\w.+\-])(?P<email>[\w.+\-]+@[\w\-]+(?:\.[\w\-]+)+)",
            r"(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)",
            r"(?i:\b(?:token|secret|password|passwd|api[_ -]?key|access[_ -]?key)\b\s*[=:]\s*[\"']?)(?P<secret>(?=[^\s\"']*[^\W_])[^\s\"']{6,})",
            rf"(?<!\w)(?P<key>(?=[a-fA-F]*\d)[0-9a-fA-F]{{32,}}|{_KEY_START}[\w\-]{{16,}})(?!\w)",
            r"(?<![\w])(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)",
            rf"(?<![\w+])(?P<phone>(?:{'|'.join(_PHONES)})(?!\d))",
            rf"(?i:\b(?:tel|telefon|teléfono|telefone|telephone|téléphone|phone|fax|mobile|móvil|handy)(?:\.:?|:)\s{{0,3}})(?P<phone_told>\(?\d(?:{_SPACE}\d){{6,14}})(?!\d)",
            r"(?<![\w\-])(?P<card>\d(?:[ \-]?\d){12,18})(?![\w\-])",
            r"(?<![\w\-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w\-])",
        ]
    )
)
# What people write before a full name.
_TOLD = "[Mm]y name is|[Mm]ein Name ist|[Jj]e m'appelle|[Mm]e llamo|[Mm]i nombre es"
_PART = rf"{_LINK}(?!(?:{_TITLES}|Herrn)\b){_CAPITAL}(?!\w)"
_NAMED = re.compile(
    rf"(?<!\w)(?:(?:{_TOLD}) (?P<told>{_PART}(?: {_PART})+)|(?P<title>{_TITLES})\.? +(?:(?:{_TITLES})\.? +)*(?P<titled>{_PART}(?: {_PART})*)|(?P<given>(?:{'|'.join(_GENDER)})(?:-{_CAPITAL})?(?: {_PART})+))"
)
_NAME = re.compile(r"(?<!\w)[A-ZÀ-ÞА-ЯЁ]\w+")
_PERSONAL = re.compile(r"[@\d]")
_KEY = re.compile(rf"(?<!\w){_KEY_START}[\w\-]{{16}}")

Entity = tuple[int, int, str, str]
"""Where an entity begins and ends, its kind, and its normal form."""


def _normal(kind: str, text: str) -> str:
    if kind in ("phone", "card", "ssn", "iban"):
        plain = "".join(filter(str.isalnum, text))
        return "+" + plain.removeprefix("00") if kind == "phone" and text.startswith(("+", "00")) else plain
    if kind == "email":  # letters whose small form is longer stay, so that places still match
        return text.lower() if text.isascii() else "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    return text


def _script(name: str) -> str:
    return "cyrillic" if "Ѐ" <= name[0] <= "ӿ" else "latin"


def _may_be_numbered(text: str) -> bool:
    """Whether a text has anything that a match of ``_NUMBERED`` needs; much faster than trying."""
    if _PERSONAL.search(text) or _KEY.search(text):
        return True
    lower = text.lower()
    return any(word in lower for word in ("token", "secret", "passw", "key"))


def find_entities(text: str | None) -> list[Entity]:
    """All entities of a text in order, none overlapping another.

    A name that is found once, by what stands before it, counts wherever the text has it.
    Masks such as ``********`` hide a secret already and are left alone.
    """
    found: list[Entity] = []
    if not text:
        return found
    if _may_be_numbered(text):
        for m in _NUMBERED.finditer(text):
            a, b = m.span(m.lastgroup)
            kind = m.lastgroup.partition("_")[0]
            found.append((a, b, kind, _normal(kind, text[a:b])))
    names: dict[str, tuple[str, str]] = {}
    for m in _NAMED.finditer(text):
        gender = next((g for g, ts in HONORIFICS.items() if m["title"] in ts), None)
        parts = _NAME.findall(m["told"] or m["titled"] or m["given"])
        for i, name in enumerate(parts):
            kind = "given" if name in _GENDER else "surname"
            if gender in ("female", "male"):
                if kind == "given" and _GENDER[name][1] != gender:
                    kind = "surname"
                if i == 0 and len(parts) > 1 and kind == "surname":
                    kind = gender  # a given name that only the title tells the gender of
            names.setdefault(name, (kind, name))
    if names:
        names = {name.upper(): entity for name, entity in names.items()} | names
        taken = bytearray(len(text))
        for a, b, _, _ in found:
            taken[a:b] = b"\1" * (b - a)
        found += [(*m.span(), *names[m[0]]) for m in _NAME.finditer(text) if m[0] in names and not any(taken[slice(*m.span())])]
    return sorted(found)


class _Draws:
    """Numbers that follow from a key, an entity and the attempt."""

    def __init__(self, key: str, kind: str, entity: str, attempt: int):
        self.seed = f"{kind}\0{entity}\0{attempt}".encode()
        self.key, self.block, self.pool = hashlib.sha256(key.encode()).digest(), 0, b""

    def below(self, n: int) -> int:
        if len(self.pool) < 4:
            self.pool += hashlib.blake2b(self.seed + self.block.to_bytes(4, "big"), key=self.key).digest()
            self.block += 1
        value, self.pool = int.from_bytes(self.pool[:4], "big"), self.pool[4:]
        return value % n

    def like(self, text: str, letters: str | None = None) -> str:
        """Characters of the same classes as the given ones."""
        out = []
        for c in text:
            if c.isdecimal():
                out.append(str(self.below(10)))
            elif c.isalpha():
                pool = letters or ("абвгдежзиклмнопрстуфхцчшэюя" if "Ѐ" <= c <= "ӿ" else "abcdefghijklmnopqrstuvwxyz")
                new = pool[self.below(len(pool))]
                out.append(new.upper() if c.isupper() else new)
            else:
                out.append(c)
        return "".join(out)


def _valid_card(digits: str) -> bool:
    doubled = [int(d) * (2 if i % 2 else 1) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def surrogate(kind: str, entity: str, key: str, attempt: int = 0) -> str:
    """The made-up normal form of an entity; from the fifth attempt on it grows."""
    draws = _Draws(key, kind, entity, attempt)
    more = "0" * (attempt // 4)
    if kind == "email":
        local, _, domain = entity.rpartition("@")
        names, dot, top = domain.rpartition(".")
        return f"{draws.like(local + more)}@{_Draws(key, 'domain', domain, 0).like(names)}{dot}{top}"
    if kind == "ip":
        if more:  # the range that is set aside for examples
            return "2001:db8:" + ":".join(f"{draws.below(1 << 16):x}" for _ in range(6))
        return ".".join(str(1 + draws.below(254)) for _ in range(4))
    if kind == "phone":
        kept = _COUNTRY.match(entity).end()
        return entity[:kept] + draws.like(entity[kept:] + more)
    if kind == "card":
        new = entity[0] + draws.like(entity[1:] + more)
        return next(x for d in "0123456789" if _valid_card(x := new[:-1] + d)) if _valid_card(entity) else new
    if kind == "iban":
        return entity[:2] + draws.like(entity[2:] + more)
    if kind == "key" or kind == "secret":
        is_hex = all(c in "0123456789abcdefABCDEF" for c in entity.rstrip("!#*$%&|"))
        return draws.like(entity + more, "abcdef" if is_hex else None)
    if kind == "given":  # the next name in a secret order: different names stay different
        names = sorted(GIVEN_NAMES[_GENDER[entity]], key=lambda n: _Draws(key, "order", n, 0).below(1 << 32))
        return names[(names.index(entity) + 1) % len(names)]
    if kind in ("female", "male", "surname"):
        script = _script(entity)
        endings = GIVEN_ENDINGS.get((script, kind), [""])
        size = 2 + attempt + draws.below(2) - (kind != "surname")
        return ("".join(SYLLABLES[script][draws.below(16)] for _ in range(size)) + endings[draws.below(len(endings))]).capitalize()
    return draws.like(entity + more)


def _dressed(kind: str, original: str, new: str) -> str:
    """A surrogate's normal form in the format of one occurrence."""
    if kind in ("phone", "card", "ssn", "iban"):
        rest = iter("00" * original.startswith("00") + new.removeprefix("+") if kind == "phone" and new[0] == "+" else new)
        return "".join(next(rest) if c.isalnum() else c for c in original) + "".join(rest)
    if kind == "email":
        if original.isupper() or len(new) != len(original):
            return new.upper() if original.isupper() else new
        return "".join(n.upper() if o.isupper() else n for o, n in zip(original, new, strict=True))
    return new.upper() if kind in ("given", "surname", "female", "male") and original.isupper() else new


def replace_entities(text: str, name: Callable[[str, str], str]) -> tuple[str, int]:
    """The text with each entity's surrogate, as ``name(kind, normal form)`` gives it, and their number."""
    parts, at, found = [], 0, find_entities(text)
    for a, b, kind, entity in found:
        parts += [text[at:a], _dressed(kind, text[a:b], name(kind, entity))]
        at = b
    return ("".join([*parts, text[at:]]) if found else text), len(found)


def _listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches):
        ids, texts = batch["doc_id"], batch["text"].to_pylist()
        rows = [(i, kind, entity) for i, t in enumerate(texts) for kind, entity in {e[2:] for e in find_entities(t)}]
        if rows:
            place, kinds, entities = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(place)), pa.array(kinds), pa.array(entities)], ["doc_id", "kind", "entity"])


def with_surrogates(docs: DataFrame, key: str) -> DataFrame:
    """Replace the entities in every text of ``docs`` (doc_id, text and any further columns).

    Finds e-mail and IP addresses, phone, card, account and social-security numbers, keys and
    passwords, and names: those after an honorific, a common given name or words such as
    "my name is", and every other mention of them in the same text.  Returns all columns, with
    text changed and n_replaced (entities in it); a column of that name is replaced.  The same
    ``key`` gives the same surrogates again; keep it secret, or discard it.

    Texts without entities come back unchanged, null ones as null.  Repeated rows are changed
    alike.  Given names are exchanged one for one within their list.  Rows without a doc_id
    are changed too, but an entity that occurs only there keeps its first surrogate.  An
    empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, new_work_dir(docs.sparkSession, "surrogates")

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    @F.pandas_udf("string")
    def drawn(kind: pd.Series, entity: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, e, key, a) for k, e, a in zip(kind, entity, attempt, strict=True)], dtype=object)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    listed = stored("entities", docs.select("doc_id", "text").mapInArrow(_listed, f"doc_id {id_type}, kind string, entity string"))
    real = listed.where("kind != 'given'").select("kind", "entity").distinct()
    drawn_now, turn = stored("draw-0", real.withColumn("attempt", F.lit(0)).withColumn("new", drawn("kind", "entity", F.lit(0)))), 0
    while True:
        # The first to draw a value keeps it, earlier attempts before later ones.
        order = Window.partitionBy("kind", "new").orderBy("attempt", "entity")
        taken = real.select("kind", F.col("entity").alias("new"), F.lit(True).alias("is_real"))
        judged = drawn_now.withColumn("place", F.row_number().over(order)).join(taken, ["kind", "new"], "left")
        clash = (F.col("place") > 1) | F.col("is_real").isNotNull()
        if not judged.where(clash).take(1):
            break
        turn += 1
        attempt = F.col("attempt") + clash.cast("int")
        again = judged.select("kind", "entity", attempt.alias("attempt"), F.when(clash, drawn("kind", "entity", attempt)).otherwise(F.col("new")).alias("new"))
        drawn_now = stored(f"draw-{turn}", again)
    moved = listed.join(drawn_now.where("attempt > 0"), ["kind", "entity"]).where("doc_id is not null")
    moved = moved.groupBy("doc_id").agg(F.collect_set(F.struct("kind", "entity", "new")).alias("redrawn"))
    moved = stored("redrawn", moved)

    docs, fields, names = carried(docs, ("n_replaced",))
    schema = T.StructType([*fields, T.StructField("n_replaced", T.LongType())])

    def change(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            texts, counts = [], np.zeros(batch.num_rows, np.int64)
            for i, (text, redrawn) in enumerate(zip(batch["text"].to_pylist(), batch["redrawn"].to_pylist(), strict=True)):
                known = {(r["kind"], r["entity"]): r["new"] for r in redrawn or ()}
                if text:
                    text, counts[i] = replace_entities(text, lambda k, e, known=known: known.get((k, e)) or surrogate(k, e, key))
                texts.append(text)
            changed = {"text": pa.array(texts, pa.string()), "n_replaced": pa.array(counts)}
            yield pa.RecordBatch.from_arrays([changed[n] if n in changed else batch[n] for n in schema.names], schema.names)

    return docs.join(moved, "doc_id", "left").mapInArrow(change, schema).toDF(*names, "n_replaced")
