"""Line-level cleaning: remove lines that fail a rule, then flag documents that lost too many words.

All logic is built from row-level native Spark expressions, so no shuffle is required.
"""

from dataclasses import dataclass
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from lossbook.llm.frames import (
    bind_once,
    whole_text,
    with_struct_fields,
    word_windows,
    split_words,
)

NAVIGATION = "navigation"
BOILERPLATE = "boilerplate"
PUNCTUATION = "punctuation"

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 8

# A line consisting of just one of these labels is navigation (English, German, French, Spanish).
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "about",
    "about us",
    "contact",
    "contact us",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "next",
    "next page",
    "previous",
    "previous page",
    "back to top",
    "skip to content",
    "read more",
    "share",
    "print",
    "startseite",
    "menü",
    "suche",
    "über uns",
    "kontakt",
    "impressum",
    "anmelden",
    "registrieren",
    "weiter",
    "nächste seite",
    "zurück",
    "vorherige seite",
    "nach oben",
    "weiterlesen",
    "teilen",
    "drucken",
    "accueil",
    "rechercher",
    "à propos",
    "contactez nous",
    "se connecter",
    "s inscrire",
    "suivant",
    "page suivante",
    "précédent",
    "page précédente",
    "haut de page",
    "lire la suite",
    "partager",
    "imprimer",
    "inicio",
    "menú",
    "buscar",
    "quiénes somos",
    "contacto",
    "iniciar sesión",
    "registrarse",
    "siguiente",
    "página siguiente",
    "anterior",
    "página anterior",
    "volver arriba",
    "leer más",
    "compartir",
    "imprimir",
)

# A short line containing one of these phrases is boilerplate (same four languages).
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "lorem ipsum",
    "our newsletter",
    "click here",
    "powered by",
    "follow us on",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "verwendet cookies",
    "nutzungsbedingungen",
    "unseren newsletter",
    "hier klicken",
    "folgen sie uns",
    "tous droits réservés",
    "politique de confidentialité",
    "utilise des cookies",
    "mentions légales",
    "notre newsletter",
    "cliquez ici",
    "suivez-nous sur",
    "todos los derechos reservados",
    "política de privacidad",
    "utiliza cookies",
    "términos de uso",
    "nuestro boletín",
    "haga clic aquí",
    "síguenos en",
)

_SENTENCE_END_PATTERN = r"""[.!?…。！？؟।]["'”’»)\]]*"""
_MENU_SEPARATOR_PATTERN = r"[|•·›>](?<=\s.)(?=\s|$)"
_PUNCTUATION_RUN_PATTERN = r"[!?#*$%&|<>=~^]{2,}"


@dataclass(frozen=True)
class LineRules:
    """Thresholds and phrase lists for ``clean_lines``.

    Attributes:
        navigation_labels: Lowercase labels that mark a line as navigation on a full-line match.
        max_words_per_link: A line with at least two separators and at most this many words per
            separator is treated as a menu.
        boilerplate_phrases: Lowercase phrases that mark a short line as boilerplate.
        short_line_words: Maximum word count of a short line. Longer lines are never boilerplate
            and need no terminal punctuation, provided they contain a sentence ending.
        max_mark_runs: Maximum number of punctuation runs, such as ``!!`` or ``###``, per word in
            a line.
        max_lost_share: Maximum fraction of words that can be removed from a kept document.
        min_words: Minimum word count before cleaning.
        max_repeat_percent: Maximum percentage of words covered by repeated n-grams.
    """

    navigation_labels: tuple[str, ...] = NAVIGATION_LABELS
    max_words_per_link: int = 5
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    short_line_words: int = 20
    max_mark_runs: float = 0.25
    max_lost_share: float = 0.4
    min_words: int = 20
    max_repeat_percent: int = 30


def clean_lines(documents: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Add each document's cleaned text, quality metrics and a ``kept`` flag.

    The added columns are:

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, computed
      on the original text, and ``base_failed``, true if that text is too short or too repetitive.
    * ``clean_text``, and the removed line counts ``n_navigation``, ``n_boilerplate`` and
      ``n_punctuation``. A line counts toward the first rule it fails. Blank lines are preserved.
    * ``lost_share``, the fraction of words removed, and ``kept``, true if ``base_failed`` is false
      and ``lost_share`` is within its threshold.

    Null text is treated as empty and rejected as too short. Text exactly at a threshold is kept.
    Each row is evaluated independently and in full. Existing columns with the same names are
    overwritten, and empty input gives an empty result.
    """

    def evaluate_document(text: Column) -> Column:
        lines = transform(split(text, "\n"), lambda line: _evaluate_line(line, rules))
        return bind_once(
            lines,
            lambda lines: bind_once(
                _compute_metrics(text, lines), partial(build_result, lines)
            ),
        )

    def build_result(lines: Column, metrics: Column) -> Column:
        n_words = metrics["n_words"]
        is_repetitive = (
            100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        base_failed = (n_words < rules.min_words) | is_repetitive
        failed_lines = F.filter(lines, lambda line: line["failed"].isNotNull())
        passed_lines = F.filter(lines, lambda line: line["failed"].isNull())
        n_removed_words = _array_sum(
            transform(failed_lines, lambda line: size(line["words"]))
        )
        removed_fraction = zeroifnull(try_divide(n_removed_words, n_words))
        return struct(
            *(metrics[name].alias(name) for name in METRIC_COLUMNS),
            base_failed.alias("base_failed"),
            array_join(passed_lines["text"], "\n").alias("clean_text"),
            *(
                _count_failures(lines, rule)
                for rule in (NAVIGATION, BOILERPLATE, PUNCTUATION)
            ),
            removed_fraction.alias("lost_share"),
            (~base_failed & (removed_fraction <= rules.max_lost_share)).alias("kept"),
        )

    return with_struct_fields(documents, bind_once(whole_text(), evaluate_document))


def count_repeated_words(words: Column, ngram_size: int = REPEAT_WINDOW) -> Column:
    """Count the words covered by n-grams of ``ngram_size`` words that occur more than once."""

    def count_covered_words(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, pos: struct(ngram.alias("text"), pos.alias("at"))
        )
        starts = bind_once(sort_array(indexed_ngrams), find_duplicate_starts)
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(bind_once(starts, compute_union_length))

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                *(get(sorted_ngrams, index + offset)["text"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def compute_union_length(starts: Column) -> Column:
        return _array_sum(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size)),
            )
        )

    return bind_once(
        word_windows(words, ngram_size, partial(concat_ws, " ")), count_covered_words
    )


def _compute_metrics(text: Column, lines: Column) -> Column:
    non_blank_lines = F.filter(lines, lambda line: size(line["words"]) > 0)["text"]

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            size(non_blank_lines) - size(array_distinct(non_blank_lines)),
            count_repeated_words(words),
        )
        named_values = zip(METRIC_COLUMNS, values, strict=True)
        return struct(*(value.cast("long").alias(name) for name, value in named_values))

    return bind_once(flatten(lines["words"]), build_metrics)


def _evaluate_line(line: Column, rules: LineRules) -> Column:
    """Return a struct of the line's text, its words and the first rule it fails (null if none)."""

    def apply_rules(words: Column) -> Column:
        n_words = size(words)
        failed_rule = (
            when(n_words == 0, None)
            .when(_is_navigation(line, n_words, rules), NAVIGATION)
            .when(_is_boilerplate(line, n_words, rules), BOILERPLATE)
            .when(_is_badly_punctuated(line, n_words, rules), PUNCTUATION)
        )
        return struct(
            line.alias("text"), words.alias("words"), failed_rule.alias("failed")
        )

    return bind_once(split_words(line), apply_rules)


def _is_navigation(line: Column, n_words: Column, rules: LineRules) -> Column:
    label = array_join(regexp_extract_all(lower(line), lit(r"[\p{L}\p{N}]+"), 0), " ")
    is_label = (n_words <= rules.max_words_per_link) & label.isin(
        *rules.navigation_labels
    )
    min_separators = greatest(n_words / rules.max_words_per_link, lit(2))
    return is_label | (
        regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)) >= min_separators
    )


def _is_boilerplate(line: Column, n_words: Column, rules: LineRules) -> Column:
    def has_phrase(lowercase_line: Column) -> Column:
        return reduce(
            or_, map(lowercase_line.contains, rules.boilerplate_phrases), lit(False)
        )

    return (n_words <= rules.short_line_words) & bind_once(lower(line), has_phrase)


def _is_badly_punctuated(line: Column, n_words: Column, rules: LineRules) -> Column:
    has_sentence_end = when(
        n_words <= rules.short_line_words, line.rlike(rf"{_SENTENCE_END_PATTERN}\s*+$")
    ).otherwise(line.rlike(rf"{_SENTENCE_END_PATTERN}(?:\s|$)"))
    return ~has_sentence_end | (
        regexp_count(line, lit(_PUNCTUATION_RUN_PATTERN))
        > rules.max_mark_runs * n_words
    )


def _count_failures(lines: Column, rule: str) -> Column:
    failures = F.filter(lines, lambda line: line["failed"] == rule)
    return size(failures).cast("long").alias(f"n_{rule}")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
