"""Built-in reference lists for the proceedings of the Hellenic Parliament."""

# Suffixes of common Greek function words, filtered out by both rule sets.
_FUNCTION_WORD_ENDINGS = """
    γιατί αλλά ότι αυτό αυτή αυτά εσείς αυτοί καλά εμείς λέτε μόνο οποία αυτήν δεκτό μαι πολύ όλος
    είναι όχι όπως δύο εάν όμως οποίο όταν όσα τώρα έχουν κύριοι κύριος κυρία θέμα λόγο έτσι ήταν
    όπου τρία τίποτα υπέρ σήμερα ίδιος ούτε λοιπόν επειδή συνεπώς πώς αυτές αφού ορίστε δηλαδή αρχή
    έχετε σχετικά λεπτό
"""

# Verb endings, titles, procedural words and given names, keyed by rule set and match kind.
_STOP_FRAGMENTS = {
    (
        "keyword",
        "suffix",
    ): f"ώ ω ει {_FUNCTION_WORD_ENDINGS} πρόεδρος υπουργέ συνάδελφος υπουργός",
    ("topic", "exact"): """
        άρθρο δεκτό έχει έγινε συνεπώς κατά σώμαγίνεται ερωτάται τροποποιήθηκε κύριο υπουργό
        νομοσχέδιο πρέπει στην τους υπάρχουν υπάρχει έχουμε στον στις προς αφορά μπορεί μέσα
        κυβέρνηση κάνει γίνει είχε όχι νομος ιωάννης γεώργιος κωνσταντίνος πολιτική χώρα κάθε
        δημήτριος κύριε μετά νικόλαος στους αθανάσιος ένας
    """,
    ("topic", "substring"): "υπουργ κύριε πρόεδρε",
    ("topic", "prefix"): "αριθμ",
    ("topic", "suffix"): _FUNCTION_WORD_ENDINGS,
}

# Words and stems that identify each theme.
_THEME_ENTRIES = {
    "environment": """
        περιβάλλον φύση απόβλητα ρύπανση βιολογικός ανανεώσιμες πηγές ενέργει κλίμα κλιματικ περιβαλλον
    """,
    "economy": """
        χρέος φόρος οικονομία ανάπτυξη ανεργία εργασία δάνειο επίδομα μνημόνιο λιτότητα οικονομ
        τράπεζ φορο ανεργ
    """,
    "defence": """
        εθνική τουρκία γείτονα άμυνα κυριαρχικά δικαιώματα σύνορα μεταναστευτικό πρεσπών πρόσφυγ
        προσφυγ στρατι στρατός όπλο ένοπλ αμύνης
    """,
    "health": "υγεία νοσοκομεί ιατρό κλινικ εμβόλι φάρμακ φαρμακ εοδυ υγει ιατρ γρίπη",
}

# Parties and leaders tracked across the crisis, spelt as in the proceedings.
_PARTIES = (
    "συνασπισμος ριζοσπαστικης αριστερας",
    "νεα δημοκρατια",
    "κομμουνιστικο κομμα ελλαδας",
    "πανελληνιο σοσιαλιστικο κινημα",
    "εξωκοινοβουλευτικός",
    "ανεξαρτητοι (εκτος κομματος)",
    "λαικος ορθοδοξος συναγερμος",
)
_LEADERS = (
    "καραμανλης αλεξανδρου κωνσταντινος",
    "σαμαρας κωνσταντινου αντωνιος",
    "παπαρηγα νικολαου αλεξανδρα",
    "βενιζελος βασιλειου ευαγγελος",
    "παπανδρεου ανδρεα γεωργιος",
)

# Given name and surname of each prime minister with no party affiliation.
_NON_PARTY_PREMIERS = (
    ("παναγιωτης", "πικραμμενος"),
    ("ξενοφων", "ζολωτας"),
    ("λουκας", "παπαδημος"),
    ("βασιλικη", "θανου"),
)

# Fallback rows for each reference table, keyed by table name and in that table's column order.
GREEK_LISTS: dict[str, list[tuple[str, ...]]] = {
    "stop_rules": [
        (*rule, word)
        for rule, words in _STOP_FRAGMENTS.items()
        for word in words.split()
    ],
    "theme_lexicon": [
        (theme, word)
        for theme, words in _THEME_ENTRIES.items()
        for word in words.split()
    ],
    "tracked_parties": [(party,) for party in _PARTIES],
    "tracked_leaders": [(leader,) for leader in _LEADERS],
    "name_fragments": list(_NON_PARTY_PREMIERS),
}
