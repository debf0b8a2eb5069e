"""Labelled findings that every secret filter learns from, whatever its corpus holds.

The texts are made up: a template gives the surroundings, and a seeded draw gives each value,
so no real credential is among them.  Secrets are random keys and passwords, assigned to a
name or, if long, anywhere in a sentence.  Harmless are addresses, paths, versions, checksums
and dates, and what stands for a secret without being one: placeholders, references to
variables, calls, settings and prose.
"""

from __future__ import annotations

import random
import string

LETTERS, HEX = string.ascii_letters, "0123456789abcdef"
NAMES = ["password", "db_password", "PASSWD", "api_key", "API_KEY", "secret", "client_secret", "auth_token", "token",
         "ACCESS_KEY", "credential", "pwd"]
WORDS = ["river", "Summer", "garden", "report", "market", "Blue", "winter", "history", "tiger", "music", "travel",
         "network", "coffee", "system", "orange", "linux", "people", "energy", "school", "dragon"]

ASSIGNMENTS = ['{name} = "{value}"', "{name}: '{value}'", '"{name}": "{value}",', "{name}={value}", "{name}: {value}",
               "export {name}={value}"]
NAMED = ["my {name} is {value}", "The {name} was {value}, I think.", 'our {name} is now "{value}".',
         "{scheme}://{user}:{value}@db{n}.{a}.com:{n}/{b}", "connect to {scheme}://{user}:{value}@10.0.0.{n}/{b}"]
SCHEMES = ["postgres", "mysql", "mongodb+srv", "redis", "amqp", "https", "ftp", "postgresql"]
SENTENCES = ["plain {value} text", "it was {value}, they said", "{value}"]

NO_VALUES = ["None", "null", "true", "false", "required", "optional", "string", "your-{name}-here", "<{name}>",
             "${{{name}}}", "{{{{ {name} }}}}", "********", "xxxxxxxx", "get_{name}()", "self.{name}", "config.{name}",
             "os.environ.get({name})", "%({name})s", "invalid", "missing", "{n}", "changed", "expired"]
PROSE = ["The {name}: {a} and {b} come first.", 'their {name}: "Every {a} needs a {b} in the end."',
         "{name}: the {a} of the {b}", "The {name} is {a} and {b}.", "your {name} is required", "their {name} was {a}",
         "the {name} is not {a}, the {name} is wrong", "a {name} is sent to the {a}", "this {name} is invalid", "no {name} was given",
         "the {name} is stored in {a}/{b}", "what the {name} is for", "the {name} was changed {n} days ago",
         'error_{name} = "Please enter the {a} again"', "One {name} of {a}: {b}, not {a}."]
HARMLESS = [
    "ask {a}.{n}@mail{d}.example.com or", "{b}.{d}@mail{n}.{a}.org", "{a} {b}.{d}@post{d}.{a}-{b}.net {b}",
    "write to {a}.{n}@mail{n}.{b}-company.com today", "see https://www.{a}-{b}.org/{b}/20{d}/{a}-{b}-{n}.html for more",
    "in /usr/lib/{a}{d}/{b}-packages/{a}_{b}.py", "the file {a}-{b}-{d}.{n}-{b}-x86_64.tar.gz",
    "{a}_{b}_20{d}0{n}_final.jpg", "the {a}-and-{b}-of-20{d} prize", "commit {hex40}", "sha256: {hex64}",
    "on 20{d}-05-1{d}T10-22-31Z", "www.{a}{b}{d}.com/{b}", "uuid {hex8}-{hex4}-{hex4}-{hex4}-{hex12}",
    "the trial NCT{n}0{n}{d}{n}7", "order {upper}{d}0{n}{n}{n}{d} of", "sha256-{base64}=", 'integrity="sha384-{base64}"',
    "http://{a}.{b}.org:{n}/{a}@{b}", "ISIN {upper}{n}00{n}{n}{d}", "doi:10.{n}{d}/{a}.{d}{n}.{n}{d}{n}",
    "either {a}/{b}/{a}{d}/{b}", "images/{a}/{b}-{n}x{n}.png"]


def _secret(pick: random.Random) -> str:
    """A random key or password of some usual form."""
    def draw(letters: str, low: int, high: int) -> str:
        return "".join(pick.choices(letters, k=pick.randint(low, high)))

    return pick.choice([
        lambda: draw(HEX, 32, 32), lambda: draw(HEX, 40, 40), lambda: draw(HEX.upper(), 40, 64),
        lambda: draw(LETTERS + string.digits, 16, 64), lambda: draw(LETTERS + string.digits + "+/", 26, 86) + "==",
        lambda: draw(LETTERS, 10, 40), lambda: draw(string.ascii_lowercase, 6, 24),
        lambda: "sk_" + draw(LETTERS + string.digits, 24, 40), lambda: draw(string.ascii_uppercase + string.digits, 16, 24),
        lambda: draw(LETTERS + string.digits + "!@#$%^&*-_", 6, 24), lambda: draw(string.digits, 6, 12),
        lambda: pick.choice(WORDS).lower() + draw(string.digits, 1, 3),
        lambda: pick.choice(WORDS).lower() + draw(string.digits, 1, 2) + pick.choice(WORDS) + draw("!?$#", 0, 1),
        lambda: pick.choice(WORDS).lower() + pick.choice(["", *WORDS]).lower(),
        lambda: pick.choice(WORDS) + draw(string.digits, 1, 4) + draw("!@#$-_.", 0, 2) + pick.choice([*WORDS, ""]),
        lambda: pick.choice(WORDS) + draw("!@#$-_.", 1, 2) + pick.choice(WORDS) + draw(string.digits, 0, 3),
    ])()


def labelled_texts(seed: int = 11, repeats: int = 40) -> list[tuple[str, int]]:
    """Short texts whose candidates are all secrets (1) or all harmless (0)."""
    pick, texts = random.Random(seed), []
    for _ in range(repeats):
        texts += [(form.format(name=pick.choice(NAMES), value=_secret(pick)), 1) for form in ASSIGNMENTS * 2]
        for form in NAMED * 2:
            a, b = pick.sample(WORDS, 2)
            texts.append((form.format(name=pick.choice(NAMES), value=_secret(pick).replace("@", "-").replace("/", "_"), a=a.lower(),
                                      b=b.lower(), n=pick.randint(1, 250), scheme=pick.choice(SCHEMES),
                                      user=pick.choice(["admin", "app", "root", a.lower()])), 1))
        texts += [(form.format(name=pick.choice(NAMES), value=" ".join(pick.sample(WORDS, pick.randint(3, 5))).lower()), 1)
                  for form in ASSIGNMENTS[:3]]
        texts += [(form.format(value="".join(pick.choices(signs, k=pick.randint(24, 48)))), 1)
                  for form, signs in zip(SENTENCES, (HEX, LETTERS + string.digits, HEX))]
        for form in [*HARMLESS, *PROSE]:
            a, b = pick.sample(WORDS, 2)
            hexes = {f"hex{k}": "".join(pick.choices(HEX, k=k)) for k in (4, 8, 12, 40, 64)}
            hexes |= {"upper": "".join(pick.choices(string.ascii_uppercase, k=3)),
                      "base64": "".join(pick.choices(LETTERS + string.digits + "+/", k=pick.choice([43, 63])))}
            text = form.format(name=pick.choice(NAMES), a=a.lower(), b=b.lower(), d=pick.randint(10, 26),
                               n=pick.randint(1, 999), **hexes)
            # In longer texts the words of an address often occur elsewhere, too.
            texts.append((f"{text} {a} {b}".lower() if pick.random() < 0.5 else text, 0))
        for value in pick.sample(NO_VALUES, 8):
            name = pick.choice(NAMES)
            texts.append((pick.choice(ASSIGNMENTS).format(
                name=name, value=value.format(name=name, n=pick.randint(0, 9999))), 0))
    return texts
