"""Surrogates for personal data: each entity becomes another one of its own kind.

Replacements are keyed permutations. An entity's parts are mapped one-to-one within
their own set (digits of a format, letters of a word, names of one gender and script), so
the same entity gets the same surrogate in every document, two entities never share one,
and no table of all entities is needed. Where a permuted value would be invalid, or
would be an entity of another kind, the permutation is applied again until it isn't,
which keeps it one-to-one. That is the collision check.

Kept as they are: formats and separators, the check digit rule of card numbers, the
class of network addresses, upper and lower case, and mail providers' top-level domains.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metafold.llm.staging import documents
from metafold.llm.text_arrays import chunks

#: Given names by script and gender, and family names by script.
GIVEN = {
    ("latin", "female"): """
        Alice Anna Carla Clara Elena Emma Eva Grace Hannah Helen Ines Jane Julia Laura Lucia Maria Marie Mary
        Nina Olivia Paula Rosa Sarah Sofia Susan Abigail Adriana Agnes Aisha Alexandra Alicia Alison Amanda
        Amelia Amy Ana Andrea Angela Angelina Anita Ann Anne Annette Antonia Ashley Audrey Barbara Beatrice
        Beatriz Bella Bernadette Beth Betty Beverly Bianca Birgit Bonnie Brenda Bridget Brigitte Brittany
        Camille Camila Carmen Carol Carolina Caroline Carolyn Catherine Cecilia Charlotte Cheryl Chiara Chloe
        Christina Christine Cindy Claire Claudia Colleen Connie Crystal Cynthia Daniela Danielle Deborah Debra
        Denise Diana Diane Donna Doris Dorothy Edith Eileen Elaine Eleanor Elisabeth Elise Eliza Elizabeth
        Ella Ellen Emily Erica Erika Erin Esther Ethel Eugenia Evelyn Fatima Fiona Florence Frances Francesca
        Francoise Françoise Gabriela Gabrielle Gertrude Gina Giulia Gloria Greta Gwendolyn Heather Heidi
        Helena Helga Ingrid Irene Iris Isabel Isabella Isabelle Jacqueline Janet Janice Jeanne Jennifer
        Jenny Jessica Jill Joan Joanna Johanna Josephine Joyce Juana Judith Judy Juliana Julie Juliette Karen
        Karin Katarina Kate Katherine Kathleen Kathryn Kathy Katie Katja Kelly Kimberly Kristen Kristina
        Larissa Lauren Leah Leila Lena Leslie Lillian Linda Lisa Lois Lori Louise Lucy Luisa Lydia Madeleine
        Madison Manuela Margaret Margarita Marcia Marianne Marilyn Marina Marion Marlene Marta Martha Martina
        Mathilde Megan Melanie Melissa Mercedes Mia Michelle Mildred Miriam Molly Monica Monika Nadia Nancy
        Naomi Natalia Natalie Natasha Nicole Nora Norma Pamela Patricia Petra Phyllis Pilar Priya Rachel
        Rebecca Regina Renate Rita Roberta Rosemary Ruth Sabine Sabrina Samantha Sandra Sara Sharon Sheila
        Shirley Silvia Simone Sonia Sophia Sophie Stephanie Susanne Sylvia Tamara Tammy Tanya Tara Teresa
        Theresa Tiffany Tina Tracy Ursula Valentina Valerie Vanessa Vera Veronica Victoria Vivian Wanda Wendy
        Yolanda Yvonne Zoe
    """.split(),
    ("latin", "male"): """
        Adam Carlos Daniel David Erik Felix Frank George Hans Hugo James Jan John Jorge Jules Karl Louis Marco
        Martin Michael Paul Pedro Peter Robert Thomas Aaron Abdul Abraham Adrian Ahmed Alan Albert Alberto
        Alejandro Alessandro Alex Alexander Alexandre Alfred Ali Allen Alvin Andre André Andreas Andrew Andy
        Angelo Anthony Antoine Anton Antonio Arnold Arthur Arturo Barry Ben Benjamin Bernard Bernd Bill Bob
        Bobby Brad Bradley Brandon Brian Bruce Bruno Bryan Carl Cedric Cesar Charles Chris Christoph
        Christophe Christopher Claude Clarence Clifford Colin Craig Curtis Dale Damien Dan Danny Darren Dave
        Dennis Derek Diego Dieter Dirk Dominic Don Donald Douglas Duncan Dylan Earl Eddie Edgar Eduardo Edward
        Edwin Elias Emil Emilio Emmanuel Enrique Eric Ernest Ernst Ethan Etienne Eugene Fabian Federico Felipe
        Fernando Florian Francesco Francis Francisco François Franz Fred Frederick Friedrich Fritz Gabriel
        Gareth Gary Gavin Geoffrey Georg Georges Gerald Gerard Gerhard Gilbert Giovanni Giuseppe Glenn Gordon
        Graham Greg Gregory Guillaume Günter Gustav Guy Harold Harry Hassan Heinrich Heinz Helmut Henri Henry
        Herbert Herman Howard Hubert Ian Ibrahim Ignacio Isaac Ivan Jack Jacob Jacques Jaime Jake Jakob Jason Jean
        Javier Jeff Jeffrey Jeremy Jerome Jerry Jesse Jim Jimmy Joachim Joe Joel Johann Johannes Jonas
        Jonathan Jose José Joseph Joshua Juan Julian Julien Jürgen Justin Karim Keith Ken Kenneth Kevin Klaus
        Kurt Kyle Lars Laurent Lawrence Leo Leon Leonard Leonardo Liam Logan Lorenzo Luc Luca Lucas Luis Luke
        Luigi Manuel Marc Marcel Marcus Mario Mark Markus Marvin Mathieu Matt Matteo Matthew Matthias Maurice
        Max Maximilian Miguel Mike Mohamed Mohammed Nathan Neil Nicholas Nicolas Nigel Noah Norman Oliver
        Olivier Omar Oscar Otto Pablo Paolo Pascal Patrick Philip Philipp Philippe Phillip Pierre Rafael
        Rainer Ralph Ramon Randy Raul Raymond Ricardo Richard Rick Robin Roberto Rodney Roger Roland Ronald
        Roy Rudolf Russell Ryan Salvador Sam Samuel Santiago Scott Sean Sebastian Sergio Simon Stanley Stefan
        Stephen Steve Steven Stuart Sven Ted Terry Theodore Tim Timothy Tobias Todd Tom Tony Travis Trevor Uwe
        Victor Vincent Vladimir Walter Warren Wayne Werner Wilhelm William Wolfgang Xavier Yusuf Zachary
    """.split(),
    ("cyrillic", "female"): """
        Анна Вера Дарья Елена Ирина Мария Надежда Ольга Светлана Татьяна Александра Алина Алла Анастасия
        Валентина Валерия Вероника Виктория Галина Евгения Екатерина Елизавета Зинаида Инна Кристина Ксения
        Лариса Лидия Любовь Людмила Маргарита Марина Наталья Нина Оксана Полина Раиса Софья Тамара Юлия Яна
    """.split(),
    ("cyrillic", "male"): """
        Алексей Андрей Борис Виктор Дмитрий Иван Михаил Николай Павел Сергей Александр Анатолий Антон Артём
        Артур Вадим Валентин Валерий Василий Виталий Владимир Владислав Вячеслав Геннадий Георгий Глеб
        Григорий Даниил Денис Евгений Егор Игорь Илья Кирилл Константин Лев Леонид Максим Никита Олег Пётр
        Роман Руслан Станислав Степан Тимур Фёдор Юрий Ярослав
    """.split(),
}
#: Common family names by script; others become words of the same sound pattern.
FAMILIES = {
    "latin": """
        Adams Allen Anderson Bailey Baker Becker Bennett Bernard Brown Campbell Carter Clark Collins Cook Cooper
        Davies Davis Diaz Dubois Dupont Edwards Evans Fernandez Fischer Garcia Gomez Gonzalez Hall Harris Hernandez
        Hill Hoffmann Hughes Jackson Johnson Jones Kelly King Klein Koch Lambert Laurent Lee Lewis Lopez Martinez
        Meyer Miller Mitchell Moore Moreau Morgan Morris Müller Murphy Nelson Parker Perez Phillips Ramirez Richter
        Rivera Roberts Robinson Rodriguez Rossi Russo Sanchez Schmidt Schneider Schulz Schwarz Scott Simon Smith
        Stewart Taylor Thompson Torres Turner Wagner Walker Weber White Williams Wilson Wood Wright Young Zimmermann
    """.split(),
    "cyrillic": """
        Алексеев Андреев Богданов Васильев Виноградов Волков Воробьёв Зайцев Захаров Иванов Козлов Комаров Кузнецов
        Лебедев Макаров Михайлов Морозов Никитин Николаев Новиков Орлов Павлов Петров Попов Романов Семёнов Сергеев
        Смирнов Соколов Соловьёв Степанов Фёдоров Яковлев
    """.split(),
}
#: Family names that are also common first words of a sentence, where they stand for the word.
WORDS = {"Long", "Young", "Short", "Little", "Small", "White", "Black", "Green", "Brown", "Best", "Rich", "Wise", "Price", "Page", "Hope", "Hall", "Hill", "King", "Wood", "Field", "Day", "May", "Will", "Grant", "Early", "Summer", "Winter"}
TITLES = {"Mr": "male", "Herr": "male", "Señor": "male", "Monsieur": "male", "Mrs": "female", "Ms": "female", "Frau": "female", "Señora": "female", "Madame": "female", "Dr": "", "Prof": ""}

LETTER = r"[^\W\d_]"
UPPER = "A-ZÀ-ÞА-ЯЁ"
FAMILY = rf"[{UPPER}](?:{LETTER}|['’-](?=[{UPPER}]))+"
#: What stands before a full name, whatever the name is.
CUES = ["name is ", "name: ", "Name: ", "named ", "I am ", "I'm ", "igned by ", "egards, ", "egards,\n", "incerely, ", "incerely,\n", "From: ", "Author: ", "Contact: "]
KNOWN = frozenset(n for names in GIVEN.values() for n in names)


def _one_of(names: Iterable[str]) -> str:
    """A pattern for any of the names, by first letter, so that most are never tried."""
    return "|".join(f"{c}(?:{'|'.join(n[1:] for n in same)})" for c, same in itertools.groupby(sorted(names), lambda n: n[0]))


_cued = "|".join(f"(?<={re.escape(cue)})" for cue in CUES)
#: Country calling codes; those not listed have three digits.
COUNTRY = re.compile(r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}")
#: Entities start where a word does. Those of capitals or digits are only tried there.
ENTITIES = re.compile(
    rf"""
    (?<!\w)(?=[\w.+(-])(?:
    (?P<email>[\w.+-]++@[\w-]+(?:\.[\w-]+)+)
    | (?=[A-Z0-9a-f])(?P<secret>AKIA[0-9A-Z]{{16}}\b | [0-9a-f]{{40}}\b | [0-9a-f]{{64}}\b)
    | (?P<iban>[A-Z]{{2}}\d{{2}}(?:[ ]?[A-Z0-9]{{4}}){{3,7}}(?:[ ]?[A-Z0-9]{{1,3}})?\b)
    | (?=[\d+(])(?:
      (?P<card>(?<![.-])(?!97[89][ -]?\d)(?:\d[ -]?){{12,18}}\d(?![\w-]))
      | (?P<ip>(?<!\.)(?:\d{{1,3}}\.){{3}}\d{{1,3}}(?![\w]|\.\d))
      | (?P<ssn>(?<!-)\d{{3}}-\d{{2}}-\d{{4}}(?![\w-]))
      | (?P<phone>(?<!\.)(?:
          (?:\+\d{{1,3}}[ .-]?)?\(\d{{2,4}}\)[ .-]?\d{{3,4}}[ .-]?\d{{3,4}}
          | (?:\d[ .-])?\d{{3}}(?P<gap>[ .-])\d{{3}}(?P=gap)\d{{4}}
          | \+\d(?:[ .-]?(?:\(\d{{1,4}}\)|\d)){{7,14}}
          | 0\d(?:[ .-]\d\d){{4}}
        )(?![\w-]))
    )
    | (?=[{UPPER}])(?:
      (?P<titled>(?:{"|".join(TITLES)})\b\.?[ ](?:[{UPPER}]{LETTER}+[ ])?{FAMILY})
      | (?P<name>(?:{_one_of(KNOWN)}|(?:{_cued})[{UPPER}]{LETTER}+)[ ](?:[{UPPER}]\.[ ])?{FAMILY})
    ))
    """,
    re.VERBOSE,
)

ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "абвгдежзийклмнопрстуфхцчшщъыьэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЪЫЬЭЮЯ"]


#: Letters of names stay vowels or consonants, so that the result can be said.
SOUNDS = ["aeiouy", "bcdfghjklmnpqrstvwxz", "AEIOUY", "BCDFGHJKLMNPQRSTVWXZ", "аеиоуыэюяё", "бвгджзйклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ"]


class Surrogates:
    """The permutations of one secret key."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode(), digest_size=32).digest()
        self.next_given: dict[str, str] = {}
        self.next_of_gender: dict[str, dict[str, str]] = {}
        self.next_family: dict[str, str] = {}
        for (script, gender), names in GIVEN.items():
            order = sorted(names, key=lambda n, kind=script + gender: self._number(kind, n))
            own = dict(zip(order, order[1:] + order[:1], strict=True))
            self.next_given |= own
            self.next_of_gender[gender] = self.next_of_gender.get(gender, {}) | own
        for script, names in FAMILIES.items():
            order = sorted(names, key=lambda n, kind=script: self._number(f"{kind} family", n))
            self.next_family |= zip(order, order[1:] + order[:1], strict=True)

    def _number(self, kind: str, about: str) -> int:
        return int.from_bytes(hashlib.blake2b(f"{kind}\0{about}".encode(), digest_size=16, key=self.key).digest())

    def characters(self, text: str, kind: str, valid: Callable[[str], bool] = lambda _: True, alphabets: list[str] = ALPHABETS) -> str:
        """Permute texts of one shape: every character stays in its alphabet, others stay.

        Alternating halves are shifted by an amount keyed by the other half (a Feistel
        network), which can be undone with the key and so never maps two texts to one.
        Between doing and undoing it, one character moves on. So no text stays as it is.
        """
        sets = [next((a for a in alphabets if c in a), c) for c in text]
        places = [i for i, a in enumerate(sets) if len(a) > 1]
        shape = f"{kind}:{''.join(a[0] for a in sets)}"
        if len(places) == 1:  # one character: a keyed shift that isn't zero
            i, size = places[0], len(sets[places[0]])
            turned = sets[i][(sets[i].index(text[i]) + 1 + self._number(shape, "") % (size - 1)) % size]
            return text[:i] + turned + text[i + 1 :]
        if not places:
            return text
        out, halves, first = list(text), (places[::2], places[1::2]), places[0]
        step_on = 1 + self._number(shape, "on") % (len(sets[first]) - 1)
        for _ in range(100):
            for turn in range(4):
                self._turn(out, sets, halves, shape, turn, 1)
            out[first] = sets[first][(sets[first].index(out[first]) + step_on) % len(sets[first])]
            for turn in (3, 2, 1, 0):
                self._turn(out, sets, halves, shape, turn, -1)
            if valid("".join(out)) and out != list(text):
                break
        return "".join(out)

    def _turn(self, out: list[str], sets: list[str], halves: tuple[list[int], list[int]], shape: str, turn: int, sign: int) -> None:
        """Shift one half of the characters by amounts that the other half sets; ``sign`` -1 undoes it."""
        moved, fixed = halves[turn % 2], halves[1 - turn % 2]
        shift = self._number(f"{shape}:{turn}", "".join(out[i] for i in fixed))
        for i in moved:
            shift, step = divmod(shift, len(sets[i])) if shift else (self._number(shape, f"{turn}:{i}"), 0)
            out[i] = sets[i][(sets[i].index(out[i]) + sign * step) % len(sets[i])]

    def given(self, name: str, gender: str = "") -> str:
        """The next name of the same list in a keyed order; unlisted names are permuted by sound.

        With a title's ``gender``, only that gender's names count as listed.
        """
        return (self.next_of_gender[gender] if gender else self.next_given).get(name) or self._by_sound(name)

    def family(self, name: str) -> str:
        return self.next_family.get(name) or self._by_sound(name)

    def _by_sound(self, name: str) -> str:
        return self.characters(name, "family", lambda n: n not in KNOWN and n not in self.next_family, SOUNDS)

    def replace(self, kind: str, text: str) -> str:
        """The surrogate of an entity found by ENTITIES."""
        if kind == "email":
            user, _, domain = text.lower().partition("@")
            host, _, top = domain.rpartition(".")
            return f"{self.characters(user, 'user')}@{self.characters(host, 'host')}.{top}"
        if kind == "card":
            digits = [c for c in text if c.isdigit()]
            if not luhn(digits):
                return self._keep_format(text, self.characters("".join(digits[1:]), "number"), digits[0])
            body = self.characters("".join(digits[1:-1]), "card")
            check = next(c for c in "0123456789" if luhn([digits[0], *body, c]))
            return self._keep_format(text, body + check, digits[0])
        if kind == "ip":
            first, *rest = text.split(".")
            moved = self._number("ip", first) % 256
            parts = [int(x) for x in rest]
            if any(x > 255 for x in parts):
                return self.characters(text, "number")
            # Each part is turned by what stands before it in the original address.
            before = first
            for i, x in enumerate(parts):
                moved = 1 + self._number("ip", before) % 255
                before += f".{x}"
                parts[i] = (x + moved) % 256
            return ".".join([first, *map(str, parts)])
        if kind == "phone":
            digits = "".join(c for c in text if c.isdigit())
            # The country code and leading zeros stay, and numbers written in different ways stay one number.
            country = COUNTRY.match(digits).group() if text.startswith("+") else ""
            own = digits[len(country) :].lstrip("0")
            return self._keep_format(text, self.characters(own, "phone", lambda d: not d.startswith("0")), digits[: len(digits) - len(own)])
        if kind == "secret" and text.startswith("AKIA"):
            return "AKIA" + self.characters(text[4:], kind)
        if kind == "secret":
            number = "".join("0123456789abcdef"[(int(c, 16) + int(k, 16)) % 16] for c, k in zip(text, f"{self._number('hex', '') | 1 << 127:032x}" * 2, strict=False))
            return number
        if kind == "iban":
            return text[:2] + self.characters(text[2:], kind)
        if kind in ("titled", "name"):
            words = text.split(" ")
            title = [words.pop(0)] if kind == "titled" else []
            gender = TITLES[title[0].rstrip(".")] if title else ""
            given = [self.given(words[0], gender)] if len(words) > 1 else []
            initial = [self.characters(w, "initial") for w in words[1:-1]]
            return " ".join([*title, *given, *initial, self.family(words[-1])])
        if kind == "family":
            return self.family(text)
        return self.characters(text, kind)

    @staticmethod
    def _keep_format(text: str, digits: str, lead: str = "") -> str:
        new = iter(lead + digits)
        return "".join(next(new) if c.isdigit() else c for c in text)

    def text(self, text: str) -> tuple[str, list[tuple[str, int, int, int, int]]]:
        """The text with surrogates, and each entity's kind, span before and span after.

        A given or family name that also stands alone is replaced like in its full name.
        """
        found = [(m.lastgroup, m.start(), m.end()) for m in ENTITIES.finditer(text)]
        full = [text[a:b].split(" ")[kind == "titled" :] for kind, a, b in found if kind in ("titled", "name")]
        alone = {words[0]: "given" for words in full} | {words[-1]: "family" for words in full}
        genders = {text[a:b].split(" ")[1]: TITLES[text[a:b].split(" ")[0].rstrip(".")] for kind, a, b in found if kind == "titled"}
        if alone:
            taken, at = found, 0
            for m in re.finditer(rf"\b(?:{'|'.join(map(re.escape, sorted(alone, key=len, reverse=True)))})\b", text):
                while at < len(taken) and taken[at][2] <= m.start():
                    at += 1
                if m.group() in WORDS and re.search(r"(?:^|[.!?\n])\s*$", text[max(0, m.start() - 20) : m.start()]):
                    continue
                if at == len(taken) or taken[at][1] >= m.end():
                    found = [*found, (alone[m.group()], m.start(), m.end())]
            found = sorted(found, key=lambda x: x[1])
        parts, spans, done, size = [], [], 0, 0
        for kind, a, b in found:
            new = self.given(text[a:b], genders.get(text[a:b], "")) if kind == "given" else self.replace(kind, text[a:b])
            size += a - done
            parts += [text[done:a], new]
            spans.append((kind, a, b, size, size + len(new)))
            size, done = size + len(new), b
        return "".join([*parts, text[done:]]), spans


def luhn(digits: list[str]) -> bool:
    """The check-digit rule of card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(int(d) for d in digits[::-2])) % 10 == 0


SPANS = "array<struct<kind:string,start:int,end:int,new_start:int,new_end:int>>"


def with_surrogates(docs: DataFrame, key: str, spans: str | None = None) -> DataFrame:
    """``docs`` with personal data replaced in ``text``; null texts stay null.

    n_chars follows the text if it is there. With ``spans``, a column of that name (a
    column that has it already is replaced) lists every entity's kind and places.
    """
    docs = docs.drop(spans) if spans else docs
    out = spans or "_spans"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keyed = Surrogates(key)
        for rows, texts in chunks(batches):
            done = [keyed.text(t) for t in texts]
            null = rows.column("text").is_null().to_pylist()
            columns = {n: rows.column(n) for n in rows.schema.names}
            columns["text"] = pa.array([None if gone else t for (t, _), gone in zip(done, null, strict=True)], columns["text"].type)
            if "n_chars" in columns:
                changed = [len(t) if s else n for (t, s), n in zip(done, columns["n_chars"].to_pylist(), strict=True)]
                columns["n_chars"] = pa.array(changed, columns["n_chars"].type)
            names = ("kind", "start", "end", "new_start", "new_end")
            kinds = pa.list_(pa.struct([(n, pa.string() if n == "kind" else pa.int32()) for n in names]))
            columns[out] = pa.array([[dict(zip(names, x, strict=True)) for x in s] for _, s in done], kinds)
            yield pa.RecordBatch.from_pydict(columns)

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), f"`{out}` {SPANS}"])
    replaced = docs.mapInArrow(run, schema)
    return replaced if spans else replaced.drop(out)


def personal_data_surrogates_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents with keyed surrogates, and where they are.

    The key comes from the session setting ``metafold.surrogates.key``; the built-in one
    is for trials, as anyone can repeat it.
    """
    key = spark.conf.get("metafold.surrogates.key", "trial key")
    return with_surrogates(documents(spark, root), key, "entities").withColumn("n_entities", F.size("entities"))
