"""Hand-written sentences in English, German, French and Spanish, with PII annotated as ``<kind:text>``.

All names, addresses and numbers are fictitious.
"""

import re

ANNOTATED_SENTENCES = """
<name:Mary Holloway> has lived at <address:17 Orchard Rd> since the spring.
Please send the parcel to <name:David Marsh>, <address:208 Station Ave>, before noon.
Yesterday <name:Sarah Quinlan> moved to <address:5 Elm St> with her two dogs.
The lease was signed by <name:Priya Raman> and witnessed by <name:Thomas Okafor>.
We met <name:James Whitlock> and <name:Emma Lindqvist> at the market.
<name:Tobiah Wren> lives at <address:90 Chapel Lane> and works nights.
My name is <name:Harriet Vale> and I was born on <birthdate:4 March 1988>.
Pay the rent into <account:GB12 ABCD 1020 3040 5060 70> by Friday.
Her IBAN is <account:NL11 ABCD 0123 4567 89>, and her mobile <contact:07700 900123>.
Ask Mrs. <name:Oyelaran> at <address:3 Kings Cross Square> for the key.
If the problem remains, contact Technical Support or visit the Help Center.
For refunds please contact Customer Service within 30 days.
Dear Hiring Team, thank you for your letter.
Dear Valued Customer, your order of 12 Red Chairs has shipped.
The World Health Assembly met in New York in May 2021.
Read Chapter 12 of the User Guide, then contact Human Resources.
Wall Street closed higher, and the Northern Line ran late.
Room 42 seats 12 people and Gate 7 opens at 9.
<name:Anna Vogelsang> wohnt in der <address:Lindenstraße 8> in Bremen.
Bitte schicken Sie das Paket an <name:Peter Kranich>, <address:Birkenweg 21, 12345 Neustadt>.
Gestern ist <name:Klaus Ebertal> in die <address:Schillerstr. 104> gezogen.
Mein Name ist <name:Wiebke Tannhof> und ich bin geboren am <birthdate:12.05.1979>.
Ich heiße <name:Torben Maiwald> und wohne am <address:Marktplatz 3>.
Sehr geehrte Frau <name:Rosendahl>, Ihr Termin findet in der <address:Berliner Straße 45> statt.
<name:Gesine Altmark> wohnt seit Jahren in der <address:Mühlengasse 7a>.
Überweisen Sie den Betrag auf <account:DE12 1234 5678 0123 4567 89> bis Montag.
Seine IBAN lautet <account:AT12 1234 5678 9012 3456>, Telefon <contact:0301 2345678>.
Wir haben <name:Julia Sommerfeld> und <name:Stefan Uhlig> eingeladen.
Das Rote Kreuz sammelte 12 Tonnen Kleidung.
Die Straße wurde 2019 gebaut, und der Weg ist 3 Kilometer lang.
In Kapitel 7 steht auf Seite 120 die Tabelle 4.
Der Deutsche Bundestag tagt am Montag im Saal 2.
<name:Marie Delacourt> habite au <address:8 rue des Lilas> depuis un an.
Envoyez le colis à <name:Pierre Vasseur>, <address:27 avenue Jean Moulin>, avant midi.
Hier, <name:Sophie Marchal> a déménagé au <address:4 place de la Mairie>.
Je m'appelle <name:Maëlle Fournel> et je suis née le <birthdate:3 avril 1990>.
<name:Aurèle Besnard> habite <address:115 boulevard du Port, 12345 Villeneuve>.
Monsieur <name:Girardot> vous attend au <address:2 chemin de la Source> demain.
Virez la somme sur <account:FR12 1234 5678 9012 3456 7890 123> avant lundi.
Son téléphone est le <contact:01 99 00 12 34>, demandez <name:Nicolas Aubry>.
La rue est fermée et la place accueille 200 personnes.
Le Conseil Constitutionnel a rendu 12 décisions en mars 2020.
Veuillez contacter le Service Client de la Banque Postale.
<name:Carmen Valdivia> vive en la <address:calle Mayor 14> desde enero.
Envíe el paquete a <name:Carlos Peñalver>, <address:Avenida del Puerto 230>, antes del viernes.
Ayer <name:Lucía Arroyo Benítez> se mudó a la <address:Calle de la Luna 6>.
Me llamo <name:Anselmo Quiroga> y nací el <birthdate:21/07/1985>.
<name:Itziar Olmedo> vive en la <address:plaza Nueva 2> con su madre.
La señora <name:Cifuentes> le espera en el <address:Paseo de Gracia 51>.
Ingrese el dinero en <account:ES12 1234 5678 9012 3456 7890> esta semana.
Su teléfono es <contact:600 123 456>, pregunte por <name:Javier Montoro>.
La calle tiene 40 casas y la plaza se llenó de gente.
El Banco Central publicó 3 informes en Buenos Aires.
""".strip().splitlines()


def unmark(sentence: str) -> tuple[str, list[tuple[str, int, int]]]:
    """Parse an annotated sentence into plain text and ``(kind, start, end)`` PII spans."""
    text, *parts = re.split(r"<(\w+):(.*?)>", sentence)
    spans = []
    for kind, pii_text, trailing_text in zip(parts[::3], parts[1::3], parts[2::3]):
        spans.append((kind, len(text), len(text) + len(pii_text)))
        text += pii_text + trailing_text
    return text, spans
