"""Word lists used by the PII labelers. Override them to suit a language or domain."""

from dataclasses import dataclass


def _split_words(text: str) -> tuple[str, ...]:
    return tuple(text.split())


@dataclass(frozen=True)
class Gazetteers:
    """Word lists for PII detection. Entries are lowercase, except `key_prefixes`, which are case-sensitive."""

    given_names: tuple[str, ...] = _split_words(
        """ahmed alice amit ana andrea anna barbara carlos carmen charles claire daniel david elena elizabeth emily
        emma fatima francisco hans james jane javier jean jennifer john jorge jose juan julia karen klaus laura linda
        lisa lucia luis maria marie mark mary michael mohammed nathalie olga patricia paul peter pierre priya rahul
        richard robert sabine sarah sofia sophie stefan susan thomas ursula william wolfgang"""
    )
    family_names: tuple[str, ...] = _split_words(
        """anderson becker bernard brown davis doe dubois dupont durand fernandez fischer garcia gonzalez gupta
        hernandez hoffmann ivanov jackson johnson jones khan kim kumar lopez martin martinez meyer miller moore
        moreau müller nguyen patel perez rodriguez rossi sanchez schmidt schneider sharma silva singh smith taylor
        thompson wagner wang weber williams wilson zhang"""
    )
    # Words that are often capitalised because they start a sentence or name a place or organisation.
    common_words: tuple[str, ...] = _split_words(
        """and avenue bank city college commons company corporation county das der die east foundation group inc
        institute lake les license limited los new north public reserved rights river road school south state
        states street the this united university west"""
    )
    street_types: tuple[str, ...] = _split_words(
        "ave avenue blvd boulevard court drive lane place rd road st street way"
    )
    mail_domains: tuple[str, ...] = _split_words(
        "com de edu es fr gov in io net org uk"
    )
    key_prefixes: tuple[str, ...] = _split_words(
        "AIza AKIA ASIA ghp_ github_pat_ glpat- sk- sk_live_ xoxb- xoxp-"
    )
    honorifics: tuple[str, ...] = _split_words(
        "dear dr frau herr madame miss mme monsieur mr mrs ms prof señor señora"
    )
    # Context words indicating that the number or hash that follows is not PII.
    counter_cues: tuple[str, ...] = _split_words(
        "build checksum commit invoice isbn md5 order part serial sha1 sha256 version"
    )
