"""A labelled sample for telling random strings from ordinary long tokens.

Random strings come in all usual alphabets and lengths. Ordinary tokens are words of
several languages and names in all usual spellings, with digits, capitals, separators,
and numbers of any length, dates and versions. The sample is the same for the same seed.
"""

from __future__ import annotations

import random
import string

ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "lower letters and digits": string.ascii_lowercase + string.digits,
    "upper letters and digits": string.ascii_uppercase + string.digits,
    "letters and digits": string.ascii_letters + string.digits,
    "base64": string.ascii_letters + string.digits + "+/",
    "base64url": string.ascii_letters + string.digits + "-_",
}
WORDS = """
the and for with from that this have will about other which their there first would these people into time just
abstract access account action active address admin after agent alias align allow amount analysis answer append
application archive argument array asset assert async attribute audio author auto available average background backup
balance base batch before begin between binary block board body boolean border branch bridge browser bucket buffer build
button bytes cache calendar callback cancel category center change channel character charge check child class clean
client clock close cloud cluster code collection color column command comment common company compare complete component
compress compute condition config connect constant container content context control convert copy core count country
create credit current custom customer daily data database date debug decimal decode default define delete deploy
description design detail develop device dialog dictionary different digest directory disable display distance document
domain double download draft driver dynamic edit effect element email empty enable encode engine entry environment equal
error event exact example except exchange execute exist expand expect explain export express extension external extra
factory failure family feature fetch field figure file filter final finance find finish fixed flag float flow folder
font force foreign format forward frame framework free function future gateway general generate global government graph
group handle hardware hash header health height hidden history home host hotel identify image implement import include
index industry info information initial input insert inside install instance integer interface internal international
interval invoice issue item iterator join journal jump kernel keyboard knowledge label language large last layer layout
learning length level library license limit line link list load local location lock logger login long lookup machine
mail main manager manual market master match matrix maximum measure media member memory menu merge message metadata
method middle minimum missing mobile model module monitor month motion mouse move multiple music name native network node
normal notification null number object offset online open operation option order organization origin output owner package
page panel parameter parent parse partition party password path pattern payment percent performance period permission
person phone picture pipeline pixel platform player plugin point policy position power prefix press price primary print
private process product profile program progress project property protocol provider proxy public publish query question
queue quick random range rate read ready real record recovery reduce reference refresh region register release remote
remove render repeat replace report request require reset resource response result return review right role root route row
sample save scale schedule schema science scope screen script search second section secure select sequence series server
service session setting shadow shape share shell short signal simple single size social socket software source space
special split stack standard start state static station status storage store stream street string strong structure style
submit success summary supply support switch symbol system table target task technology template temporary terminal test
text theme thread threshold ticket title token tools topic total track trade train transaction transfer transform travel
trigger type unique unit universe unknown update upload usage user utility valid value variable vector verify version
video view virtual visible warning watch weather website week weight widget width window wizard word worker world wrapper
write xml year yellow young zero zone
aber arbeit aufgabe ausgabe bearbeitung beispiel bericht beschreibung bundes daten eigenschaft einstellung entwicklung
erfahrung forschung freundschaft geschichte gesellschaft gesetz geschwindigkeit grund haupt jahr kranken leistung
mitglied moeglichkeit nachricht oeffentlich pflicht regierung schiff schule sicherheit stadt steuer technik
unterschied verantwortung verfahren versicherung verwaltung wasser wirtschaft wissenschaft zeitung zusammen
ainsi apprentissage aujourd beaucoup bibliotheque changement chaque connaissance demande developpement entreprise
environnement etablissement fonctionnement gouvernement heureusement jeunesse lumiere maintenant mouvement nouvelle
particulierement politique premier quelques recherche travail utilisateur
administracion ahora aunque biblioteca ciudad conocimiento desarrollo direccion educacion empresa espanol funcionamiento
gobierno investigacion mayoria movimiento necesidad nombre pequeno pregunta siguiente tambien trabajo universidad usuario
""".split()
SHORT = "id io db ui js py api url sql xml css utf http tcp ip abs arg dir env fn len max min num obj pos ptr ref src str tmp val".split()


def random_string(rng: random.Random, alphabet: str, length: int) -> str:
    return "".join(rng.choices(ALPHABETS[alphabet], k=length))


def ordinary_token(rng: random.Random) -> str:
    """A word, name, path, number, date or version."""
    if rng.random() < 0.15:
        digits = lambda n: "".join(rng.choices(string.digits, k=n))
        return rng.choice([digits(rng.randint(8, 24)), f"20{digits(2)}-{digits(2)}-{digits(2)}", f"{digits(3)}-{digits(4)}",
                           "-".join(digits(4) for _ in range(4)), f"20{digits(6)}T{digits(6)}Z", f"{digits(4)}/{digits(2)}"])
    words = [rng.choice(SHORT if rng.random() < 0.15 else WORDS) for _ in range(rng.randint(1, 5))]
    if rng.random() < 0.3:
        words[rng.randrange(len(words))] += str(rng.choice([1, 2, 3, 8, 16, 32, 64, 128, 256, rng.randint(0, 9999)]))
    style = rng.randrange(8)
    if style == 0:
        return "".join(words)
    if style == 1:
        return words[0] + "".join(w.capitalize() for w in words[1:])
    if style == 2:
        return "".join(w.capitalize() for w in words)
    if style == 3:
        return "_".join(words).upper()
    if style == 4:
        return "".join(words).upper()
    joined = rng.choice("_-/").join(w.capitalize() if style == 5 else w for w in words)
    return rng.choice(["", "", "/", "_", "--"]) + joined + rng.choice(["", "", "", "/", "=", "_"])


def labelled(seed: int = 1, n: int = 20_000) -> list[tuple[str, bool]]:
    """``n`` random strings of 8 to 64 characters and ``n`` ordinary tokens, with whether each is random."""
    rng = random.Random(seed)
    names = list(ALPHABETS)
    return ([(random_string(rng, names[k % len(names)], rng.randint(8, 64)), True) for k in range(n)]
            + [(ordinary_token(rng), False) for _ in range(n)])
