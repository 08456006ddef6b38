"""Porter (1980) English and Snowball Russian stemmers for single lower-case tokens.

Both follow the published algorithm descriptions. They are small per-token helpers; Spark
applies them through a vectorized Pandas UDF (see ``docweave.functions.analyzer``).
"""

from __future__ import annotations

# --- Porter (1980), with the two refinements of Martin Porter's own published C version
# (bli -> ble and logi -> log in step 2) and words of one or two letters left alone.

_STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
          ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
          ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
          ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
          ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"), ("logi", "log")]
_STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
          ("ful", ""), ("ness", "")]
_STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
          "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]


def _cons(w: str, i: int) -> bool:
    ch = w[i]
    if ch in "aeiou":
        return False
    if ch == "y":
        return i == 0 or not _cons(w, i - 1)
    return True


def _measure(w: str) -> int:
    """Number of vowel-consonant sequences in ``w``."""
    n, i, size = 0, 0, len(w)
    while i < size and _cons(w, i):
        i += 1
    while i < size:
        while i < size and not _cons(w, i):
            i += 1
        if i >= size:
            break
        while i < size and _cons(w, i):
            i += 1
        n += 1
    return n


def _has_vowel(w: str) -> bool:
    return any(not _cons(w, i) for i in range(len(w)))


def _double_cons(w: str) -> bool:
    return len(w) >= 2 and w[-1] == w[-2] and _cons(w, len(w) - 1)


def _cvc(w: str) -> bool:
    n = len(w)
    return (n >= 3 and _cons(w, n - 1) and not _cons(w, n - 2) and _cons(w, n - 3)
            and w[-1] not in "wxy")


def _first_suffix(w: str, suffixes):
    for item in suffixes:
        s = item[0] if isinstance(item, tuple) else item
        if w.endswith(s):
            return item
    return None


def porter_stem(word: str) -> str:
    """Porter stemming of one lower-case token."""
    w = word
    if len(w) <= 2:
        return w
    # step 1a
    if w.endswith("sses") or w.endswith("ies"):
        w = w[:-2]
    elif w.endswith("s") and not w.endswith("ss"):
        w = w[:-1]
    # step 1b
    if w.endswith("eed"):
        if _measure(w[:-3]) > 0:
            w = w[:-1]
    else:
        for suf in ("ed", "ing"):
            if w.endswith(suf) and _has_vowel(w[:-len(suf)]):
                w = w[:-len(suf)]
                if w.endswith(("at", "bl", "iz")):
                    w += "e"
                elif _double_cons(w) and w[-1] not in "lsz":
                    w = w[:-1]
                elif _measure(w) == 1 and _cvc(w):
                    w += "e"
                break
    # step 1c
    if w.endswith("y") and _has_vowel(w[:-1]):
        w = w[:-1] + "i"
    # steps 2 and 3
    for table in (_STEP2, _STEP3):
        hit = _first_suffix(w, table)
        if hit and _measure(w[:-len(hit[0])]) > 0:
            w = w[:-len(hit[0])] + hit[1]
    # step 4
    hit = _first_suffix(w, _STEP4)
    if hit:
        stem = w[:-len(hit)]
        if hit == "ion" and not stem.endswith(("s", "t")):
            hit = None
        if hit and _measure(stem) > 1:
            w = stem
    # step 5
    if w.endswith("e"):
        m = _measure(w[:-1])
        if m > 1 or (m == 1 and not _cvc(w[:-1])):
            w = w[:-1]
    if w.endswith("ll") and _measure(w) > 1:
        w = w[:-1]
    return w


def remove_possessive(word: str) -> str:
    """Drop a trailing possessive ``'s`` or ``’s``."""
    if word.endswith("'s") or word.endswith("’s"):
        return word[:-2]
    return word


# --- Snowball Russian ------------------------------------------------------------------

_RU_VOWELS = "аеиоуыэюя"
# Ending groups of the Snowball Russian stemmer. Groups marked "after а/я" only apply when
# the ending follows а or я (which stays).
_GERUND_AFTER_A = ("в", "вши", "вшись")
_GERUND = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
_REFLEXIVE = ("ся", "сь")
_ADJECTIVE = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым",
              "ом", "его", "ого", "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
_PARTICIPLE_AFTER_A = ("ем", "нн", "вш", "ющ", "щ")
_PARTICIPLE = ("ивш", "ывш", "ующ")
_VERB_AFTER_A = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют",
                 "ны", "ть", "ешь", "нно")
_VERB = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл",
         "им", "ым", "ен", "ило", "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить",
         "ыть", "ишь", "ую", "ю")
_NOUN = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей",
         "ой", "ий", "й", "иям", "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях",
         "ы", "ь", "ию", "ью", "ю", "ия", "ья", "я")
_SUPERLATIVE = ("ейш", "ейше")
_DERIVATIONAL = ("ост", "ость")


def _ru_regions(w: str) -> tuple[int, int]:
    """Start of RV (after the first vowel) and of R2."""
    rv = next((i + 1 for i, ch in enumerate(w) if ch in _RU_VOWELS), len(w))

    def after_vc(start: int) -> int:
        for i in range(start + 1, len(w)):
            if w[i] not in _RU_VOWELS and w[i - 1] in _RU_VOWELS:
                return i + 1
        return len(w)
    r1 = after_vc(0)
    return rv, after_vc(r1)


def _longest_ending(w: str, limit: int, *groups):
    best = None
    for group in groups:
        for s in group:
            if (best is None or len(s) > len(best)) and w.endswith(s) and len(w) - len(s) >= limit:
                best = s
    return best


def _strip(w: str, rv: int, plain=(), after_a=()):
    """Remove the longest ending of ``plain`` or ``after_a`` inside RV; None if none applies.

    An ``after_a`` ending must follow а or я inside RV; when the longest ending fails that
    test, nothing is removed (shorter endings are not tried).
    """
    s = _longest_ending(w, rv, plain, after_a)
    if s is None:
        return None
    cut = len(w) - len(s)
    if s in after_a and s not in plain and (cut - 1 < rv or w[cut - 1] not in "ая"):
        return None
    return w[:cut]


def russian_stem(word: str) -> str:
    """Snowball Russian stemming of one lower-case token (ё is read as е)."""
    w = word.replace("ё", "е")
    rv, r2 = _ru_regions(w)
    # step 1
    r = _strip(w, rv, _GERUND, _GERUND_AFTER_A)
    if r is not None:
        w = r
    else:
        r = _strip(w, rv, _REFLEXIVE)
        if r is not None:
            w = r
        r = _strip(w, rv, _ADJECTIVE)
        if r is not None:
            w = r
            p = _strip(w, rv, _PARTICIPLE, _PARTICIPLE_AFTER_A)
            if p is not None:
                w = p
        else:
            r = _strip(w, rv, _VERB, _VERB_AFTER_A)
            if r is None:
                r = _strip(w, rv, _NOUN)
            if r is not None:
                w = r
    # step 2
    if w.endswith("и") and len(w) - 1 >= rv:
        w = w[:-1]
    # step 3
    s = _longest_ending(w, rv, _DERIVATIONAL)
    if s is not None and len(w) - len(s) >= r2:
        w = w[:-len(s)]
    # step 4
    s = _longest_ending(w, rv, _SUPERLATIVE, ("н", "ь"))
    if s in _SUPERLATIVE:
        w = w[:-len(s)]
        if w.endswith("нн") and len(w) - 2 >= rv:
            w = w[:-1]
    elif s == "н":
        if w.endswith("нн") and len(w) - 2 >= rv:
            w = w[:-1]
    elif s == "ь":
        w = w[:-1]
    return w
