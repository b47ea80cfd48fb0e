"""Hand-written sentences held out from tagger training. All names, addresses and numbers are fictional."""

HELD_OUT_SENTENCES = """
<name:John Smith> lives at <address:42 Baker St> with his sister.
The invoice went to <name:Laura Pemberton> at <address:310 Harbour Road> last week.
According to <name:Robert Ashby>, nobody was hurt.
<name:Kwame Adjei> chaired the meeting.
Transfer it to <account:GB99 WXYZ 6016 1331 9268 19> today.
Dr. <name:Imogen Farrow> was born on <birthdate:19 June 1964>.
You can reach <name:Michael Dunne> on <contact:555-010-7788>.
Deliveries go to <address:7 Larch Crescent> after six.
Please contact Customer Support if the light stays red.
The United Nations Security Council sat for 3 Long Days.
Frau <name:Hellwig> wohnt in der <address:Hauptstraße 12>.
Der Brief ging an <name:Thomas Brandner>, <address:Kastanienallee 77, 54321 Altdorf>.
Laut <name:Sabine Kröger> war niemand zu Hause.
<name:Fridolin Amsel> leitet den Chor.
Das Konto <account:DE99 3704 0044 0532 0130 00> wurde gesperrt.
Er ist geboren am <birthdate:01.11.1992> und lebt im <address:Amselweg 5>.
Die Neue Galerie zeigt 30 Bilder in Raum 12.
Sein Büro liegt <address:Unter den Eichen 9>.
<name:Jean Morvan> habite au <address:12 rue de la Paix>.
La lettre est adressée à <name:Claire Dumesnil>, <address:3 impasse des Roses>.
Selon <name:Philippe Renaudin>, tout va bien.
<name:Soizic Kerhervé> dirige la chorale.
Le compte <account:FR99 3000 6000 0112 3456 7890 189> est clos.
Madame <name:Thibault> est née le <birthdate:14 juillet 1971>.
Le Tour de France traverse 12 villes et la Seine.
<name:Juan Escudero> vive en la <address:calle Serrano 88>.
La carta es para <name:Elena Robledo Sanz>, <address:Avenida de la Paz 5>.
Según <name:Miguel Aranda>, todo salió bien.
<name:Eusebio Tordesillas> dirige el coro.
La cuenta <account:ES99 2100 0418 4502 0005 1332> está cerrada.
El señor <name:Barrios> dejó su teléfono <contact:611 222 333>.
El Real Madrid ganó 3 partidos en Santa Cruz.
""".strip().splitlines()
