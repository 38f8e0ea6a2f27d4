"""Word lists and categorical weights used by the generators.

The categorical values and their weights are the warehouse's interface (queries and audits
compare against them); the free texts (names, streets, notes, comments) are this library's
own invented vocabulary.
"""

# ---- categorical columns and their percent weights -----------------------------------------

SITE_TYPES = (("warsztat", 30), ("sklep", 20), ("warsztat_i_sklep", 50))
CUSTOMER_TYPES = (("indywidualny", 70), ("firma", 30))
WORK_ORDER_STATUS = (("nowe", 2), ("w_trakcie", 3), ("oczekuje_na_czesci", 1), ("zakonczone", 92), ("anulowane", 2))
LINE_TYPES = (("usluga", 40), ("czesc", 60))
PAYMENT_METHODS = (("gotówka", 15), ("karta", 40), ("przelew", 20), ("BLIK", 15), ("leasing", 5), ("raty", 5))
SALES_HOURS = tuple(range(7, 20))
SALES_HOUR_WEIGHTS = (3, 8, 10, 10, 9, 8, 8, 8, 8, 8, 8, 7, 5)
DOCUMENT_TYPES = (("faktura_VAT", 35), ("paragon", 60), ("faktura_korygujaca", 5))
SOURCE_TYPES = (("work_order", 15), ("sales", 85))
PAYMENT_TERMS_DAYS = ((0, 50), (7, 15), (14, 20), (30, 15))
INVOICE_STATUS = (("oplacona", 80), ("oczekuje", 10), ("przeterminowana", 7), ("anulowana", 3))
PAYMENT_STATUS = (("zrealizowana", 90), ("oczekuje", 5), ("odrzucona", 3), ("zwrot", 2))
MOVEMENT_TYPES = (
    ("przyjecie", 25), ("wydanie_sprzedaz", 35), ("wydanie_warsztat", 25), ("zwrot", 5), ("korekta", 5),
    ("inwentaryzacja", 5),
)
OUTBOUND_MOVEMENTS = ("wydanie_sprzedaz", "wydanie_warsztat")
STOCK_DOCUMENTS = ("PZ", "WZ", "RW", "ZW", "KOR", "INW")
APPOINTMENT_STATUS = (("potwierdzona", 10), ("zrealizowana", 75), ("anulowana", 10), ("niestawienie_sie", 5))
BOOKING_CHANNELS = (("telefon", 35), ("online", 40), ("osobiscie", 15), ("email", 10))
PO_STATUS = (("zlozono", 3), ("w_realizacji", 5), ("dostarczone", 85), ("czesciowo_dostarczone", 5), ("anulowane", 2))
RATINGS = ((1, 3), (2, 5), (3, 12), (4, 30), (5, 50))
FEEDBACK_CATEGORIES = (
    ("obsluga", 20), ("jakosc_naprawy", 25), ("czas_realizacji", 15), ("cena", 15), ("czystosc", 10), ("ogolna", 15),
)
FEEDBACK_CHANNELS = (("google", 40), ("formularz_online", 30), ("email", 20), ("telefon", 10))
LOYALTY_EVENTS = (("naliczenie_punktow", 60), ("wymiana_punktow", 20), ("bonus", 10), ("wygasniecie", 10))
LOYALTY_POINTS = ((-500, 5), (-200, 7), (-100, 8), (10, 20), (20, 25), (50, 15), (100, 10), (200, 5), (500, 5))
LOYALTY_TIERS = (("standard", 50), ("silver", 30), ("gold", 15), ("platinum", 5))
SHIFT_STARTS = ((6, 5), (7, 25), (8, 30), (9, 15), (10, 5), (12, 10), (14, 10))
SHIFT_LENGTHS = ((4, 10), (6, 10), (8, 60), (10, 15), (12, 5))
SHIFT_TYPES = (
    ("dzienna", 40), ("poranna", 15), ("popoludniowa", 15), ("nocna", 2), ("wolne", 15), ("urlop", 8),
    ("chorobowe", 5),
)
OVERTIME_HOURS = (0, 0, 0, 0, 0, 1, 2, 3, 4)
ATTENDANCE = (
    ("obecny", 88), ("nieobecny_usprawiedliwiony", 8), ("nieobecny_nieusprawiedliwiony", 2), ("spozniony", 2),
)
WO_DISCOUNTS = (0, 0, 0, 5, 10, 15)
SALE_DISCOUNTS = (0, 0, 0, 0, 5, 10, 15, 20)
SALE_QUANTITIES = (1, 1, 1, 2, 2, 3, 4)
PAYMENT_TERMS_SUPPLIER = (14, 21, 30, 45, 60)

MAKES = (
    ("Aurexa", 12), ("Borvik", 11), ("Cantara", 10), ("Delmo", 8), ("Estria", 8), ("Fenwick", 6), ("Galvo", 6),
    ("Hestia", 6), ("Iveno", 5), ("Jorvik", 5), ("Kalmar", 4), ("Lorenzi", 4), ("Mistral", 4), ("Norda", 3),
    ("Orsini", 3), ("Pavona", 2), ("Quando", 2), ("Rivet", 2), ("Solvay", 2), ("Tarven", 2),
)
FUELS = (("benzyna", 35), ("diesel", 30), ("LPG", 15), ("hybryda", 15), ("elektryczny", 5))
ENGINE_SIZES = ((1.0, 5), (1.2, 10), (1.4, 15), (1.5, 12), (1.6, 18), (1.8, 12), (2.0, 12), (2.2, 6), (2.5, 5),
                (3.0, 5))
COLOURS = ("perłowy", "antracytowy", "bordowy", "turkusowy", "oliwkowy", "piaskowy", "miedziany", "kremowy", "błękitny",
           "pomarańczowy", "fioletowy", "stalowy")

# ---- invented free texts ---------------------------------------------------------------------

MALE_FIRST = ("Adam", "Bartosz", "Cezary", "Damian", "Emil", "Filip", "Grzegorz", "Henryk", "Igor", "Jacek",
              "Kamil", "Leszek", "Marek", "Norbert", "Oskar", "Piotr", "Rafał", "Szymon", "Tomasz", "Witold")
FEMALE_FIRST = ("Agata", "Beata", "Celina", "Dorota", "Ewa", "Fabiola", "Grażyna", "Halina", "Iwona", "Joanna",
                "Karolina", "Lidia", "Marta", "Natalia", "Olga", "Paulina", "Renata", "Sylwia", "Teresa", "Zofia")
LAST_NAMES = ("Nowak", "Mazur", "Zając", "Król", "Wieczorek", "Kaczmarek", "Wróbel", "Sikora", "Baran", "Kubiak",
              "Pawlak", "Michalak", "Walczak", "Szulc", "Bąk", "Chmiel", "Duda", "Gajda", "Jasiak", "Kmieć",
              "Lis", "Madej", "Nowicz", "Pietrzak", "Rogal", "Sowa", "Tomczak", "Urban", "Wilk", "Żak")
STREETS = ("Słoneczna", "Kolejowa", "Łąkowa", "Lipowa", "Polna", "Leśna", "Ogrodowa", "Kwiatowa", "Szkolna",
           "Długa", "Krótka", "Parkowa", "Młyńska", "Brzozowa", "Zielona", "Spokojna")
COMPANY_STEMS = ("Auto", "Moto", "Trans", "Serwo", "Tech", "Bud", "Agro", "Flota", "Kar", "Stal", "Opon", "Lak")
COMPANY_ENDINGS = ("pol", "ex", "mar", "tex", "bud", "net", "car", "trans")
LEGAL_FORMS = ("sp. z o.o.", "S.A.", "sp.j.", "s.c.", "sp.k.")
MAIL_HOSTS = ("poczta.example", "mail.example", "skrzynka.test", "firma.test")
PLATE_DISTRICTS = ("QA", "QB", "QK", "QL", "QM", "QP", "QR", "QRT", "QS", "QW", "QZ", "QX")

WORK_ORDER_NOTES = (
    "", "", "Kluczyki leżą w depozycie", "Fotelik dziecięcy zostaje w środku", "W bagażniku wiozę narzędzia", "Radio nie pamięta stacji",
    "Proszę o zdjęcia wymienionych części", "Pies bywał na tylnej kanapie", "Samochód pożyczony od brata", "Bagażnik otwiera się tylko z pilota",
    "Faktura na żonę", "Zapasowe koło jest u mnie w domu", "Zegar spieszy się o godzinę", "Popielniczka się zacina",
    "Odbiorę w sobotę przed południem", "Dywaniki schną na balkonie",
)
FEEDBACK_COMMENTS = (
    "", "Kawa w recepcji ratuje poranek.", "Parking ciasny jak puszka sardynek.", "Pan przy ladzie zna moje auto z imienia.",
    "Zgubili mi dywanik, ale znaleźli.", "Przyjechałem rowerem, wróciłem autem.", "Muzyka w poczekalni gra za głośno.",
    "Na paragonie brakło miejsca na żarty.", "Trzeci raz tu jestem i wciąż trafiam.", "Szyld z ulicy jest niewidoczny.", "Dzieci dostały balony.",
    "Winda na parking nie jeździła.", "Kartka z podpisem mechanika to miły gest.", "Pachnie tam gumą i cynamonem.", "Zapłaciłem telefonem w minutę.",
    "Drzwi wejściowe skrzypią.", "Kot warsztatowy skradł całą uwagę.", "Numerki do kolejki się skończyły.", "Mapka dojazdu prowadzi w pole.",
    "Wrócę z drugim samochodem.",
)
INVENTORY_NOTES = ("", "", "", "", "Paleta przy bramie", "Etykieta do wydruku", "Regał pod oknem", "Ważone ponownie")
APPOINTMENT_NOTES = ("", "", "", "", "Wjazd od podwórza", "Kontakt tylko SMS-em", "Przyczepa na haku", "Kluczyk w skrytce", "Odbierze sąsiad")
LOYALTY_NOTES = ("Pierwszy wpis na karcie", "Przeliczenie nocne", "Kupon z gazetki", "Konkurs letni", "Zaokrąglenie punktów", "Karta zastępcza",
                 "Ankieta wypełniona", "Pakiet zimowy", "Wpis ręczny")


def model_names(make: str, n: int) -> list[str]:
    """The first ``n`` models of a make: its initial, which no other make has, and a size."""
    return [f"{make[0]}{10 * (i + 1)}" for i in range(n)]
