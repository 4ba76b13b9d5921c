"""Reference data for detecting and generating personal names: common names, titles and syllables."""

FEMALE, MALE, EITHER = "female", "male", "either"

# Common given names that are not also everyday words.
GIVEN_NAMES = {
    FEMALE: """
        Alice Amanda Anna Barbara Carmen Catherine Chloé Claudia Elena Elizabeth Emily Emma Fatima
        Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria Marie Mary
        María Monika Nathalie Olivia Patricia Sabine Sarah Sofia Sophie Susan Ursula
        Aisha Amy Angela Ashley Christine Deborah Donna Francesca Giulia Helen Ingrid Kimberly
        Margaret Melissa Michelle Nancy Nicole Olga Priya Rachel Rebecca Sandra Stephanie Yuki
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Άννα Ελένη Κατερίνα Μαρία Σοφία
    """.split(),
    MALE: """
        Ahmed Andreas Andrew Antonio Carlos Charles Daniel David François George Hans Jacques James
        Javier John José Joseph Juan Jürgen Klaus Louis Luis Matthew Michael Michel Miguel Nicolas
        Paul Pedro Peter Pierre Richard Robert Stefan Steven Thomas William Wolfgang
        Alexander Amit Anthony Benjamin Brian Christopher Edward Eric Giovanni Hiroshi Ivan Jacob
        Jason Jonathan Joshua Kenneth Kevin Marco Mohammed Omar Patrick Rahul Ryan Samuel Timothy
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
        Γιάννης Γιώργος Δημήτρης Κώστας Νίκος
    """.split(),
}

# Common surnames that are not also everyday words.
SURNAMES = """
    Ali Anderson Chen Davis Dubois Fernández Garcia García Gonzalez González Gupta Harris Hernandez
    Jackson Johnson Jones Khan Kim Kowalski Kumar Lee Lewis Li Liu Lopez López Martinez Martínez
    Meyer Miller Moore Moreau Müller Nguyen Okafor Patel Pérez Robinson Rodriguez Rodríguez Rossi
    Santos Sato Schmidt Sharma Silva Singh Smith Suzuki Tanaka Taylor Thompson Wang Williams Wilson
    Zhang
""".split()

# Particles that can prefix a surname.
PARTICLES = [
    "van der",
    "van den",
    "van",
    "von",
    "de la",
    "de",
    "del",
    "da",
    "di",
    "du",
    "bin",
]

# Titles that mark the following capitalised words as a name.
TITLES = {
    FEMALE: "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta".split(),
    MALE: "Herr Herrn Monsieur Mr Señor Sr".split(),
    EITHER: "Dr Prof".split(),
}

# (consonants, vowels, alphabet) per script. Generated names alternate consonants and vowels.
LETTERS = {
    "Latin": ("bdfghklmnprstv", "aeiou", "abcdefghijklmnopqrstuvwxyz"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу", "абвгдежзиклмнопрстуфхцчшэюя"),
    "Greek": ("βγδθκλμνπρστφ", "αειου", "αβγδεζηθικλμνξοπρστυφχψω"),
}

# Additional scripts, each given as the first and last letter of an inclusive code point range.
_LETTER_RANGES = {
    "Arabic": "تغ",
    "Armenian": "աֆ",
    "Bengali": "কন",
    "Devanagari": "कन",
    "Georgian": "აჰ",
    "Han": "一仿",
    "Hangul": "가곿",
    "Hebrew": "את",
    "Hiragana": "かぢ",
    "Katakana": "カヂ",
    "Thai": "กฮ",
}
ALPHABETS = {script: alphabet for script, (*_, alphabet) in LETTERS.items()} | {
    script: "".join(map(chr, range(ord(first), ord(last) + 1)))
    for script, (first, last) in _LETTER_RANGES.items()
}

# Suffixes for generated given names and surnames, keyed by script and gender.
NAME_SUFFIXES = {
    ("Latin", FEMALE): ("ina ella issa", "son ley ford man"),
    ("Latin", MALE): ("ian ert us", "son ley ford man"),
    ("Latin", EITHER): ("in is ey", "son ley ford man"),
    ("Cyrillic", FEMALE): ("ина ана", "ова ина"),
    ("Cyrillic", MALE): ("ий ан", "ов ин"),
    ("Cyrillic", EITHER): ("аша", "енко"),
    ("Greek", FEMALE): ("ία ίνα", "άκη ίδου"),
    ("Greek", MALE): ("ιος ής", "άκης ίδης"),
    ("Greek", EITHER): ("ις", "όγλου"),
}
