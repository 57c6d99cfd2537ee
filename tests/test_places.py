import random
import unicodedata

from haze.operators.places import find_places


def fold(text):
    return "".join(c for c in unicodedata.normalize("NFD", text.strip().lower()) if unicodedata.category(c)[0] != "M")


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def brute(label, rows):
    if label is None or "," not in label:
        return None, None, None
    city, country = map(fold, label.rsplit(",", 1))
    near = [(distance(city, fold(name)), lat, lon) for land, name, lat, lon in rows
            if land and name is not None and fold(land) == country and distance(city, fold(name)) <= len(city) // 5]
    edits = min((n for n, *_ in near), default=None)
    pairs = {(lat, lon) for n, lat, lon in near if n == edits and None not in (lat, lon)}
    return *(pairs.pop() if len(pairs) == 1 else (None, None)), edits


def test_equals_comparing_all_pairs(spark):
    draw = random.Random(8)
    name = lambda n: "".join(draw.choices("abé ", k=n)).strip() or "b"
    rows = [(draw.choice(["Łand", "ländle"]), name(draw.randrange(1, 17)), float(i), draw.choice([1.0, 1.0, None])) for i in range(150)]
    rows += [(None, "a", 1.0, 1.0), ("Łand", None, 1.0, 1.0), ("Łand", "Aaaaaa", 5.0, 5.0), ("Łand", "Aaaaaa", 5.0, 5.0)]
    labels = [f"{n.upper()} , {c} " for c, n, *_ in rows[:60]] + [f"{name(draw.randrange(1, 17))},LANDLE" for _ in range(200)]
    for _, city, *_ in rows[:150]:  # one letter more, less or other
        at = draw.randrange(len(city))
        labels.append(f"{city[:at]}{draw.choice('bx')}{city[at + draw.randrange(2):]}, Łand")
    labels += [None, "", "no comma", ",", "a, b, Łand", "aaaaaa,łand", "aaaaaa,łand"]
    gazetteer = spark.createDataFrame(rows, "country string, city string, latitude double, longitude double")
    requests = spark.createDataFrame(list(enumerate(labels)), "request_id long, label string")
    got = {r["request_id"]: tuple(r)[2:] for r in find_places(requests, gazetteer).collect()}
    assert got == {i: brute(label, rows) for i, label in enumerate(labels)}
    assert sum(edits not in (None, 0) for *_, edits in got.values()) > 20
