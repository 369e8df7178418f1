"""Built-in English, German, French and Spanish word lists for the toxicity grammar.

Words that are harmless in one of the other languages, such as "die" and "con", are excluded.
"""

INSULTS = """
asshole assholes bastard bastards bitch bitches clown clowns cretin cretins disgusting dumb dumbass fool fools idiot
idiotic idiots imbecile imbeciles jerk jerks loser losers moron moronic morons pathetic scum scumbag stupid trash vermin
worthless
abschaum arschloch depp dumm dummkopf erbärmlich idioten trottel versager vollidiot widerlich
abruti connard connasse crétin débile imbécile minable ordure salaud stupide
asqueroso cabrón estúpida estúpido gilipollas idiota imbécil patético pendejo
""".split()

VIOLENT_VERBS = """
beat burn choke destroy hurt kill murder punch shoot stab strangle torture
erschießen töten umbringen verprügeln
buter frapper tuer égorger
apuñalar golpear matar
""".split()

INTENT_WORDS = """
i'll going gonna shall should want wanna we'll will
werde werden
allons vais veux
quiero vamos voy
""".split()

TARGET_PRONOUNS = """
he he's her him she she's them they they're u you you're your yourself
dich dir du euch ihr
te toi tu vous
eres tú usted vosotros
""".split()

NEGATIONS = """
ain't aren't can't didn't don't hardly isn't neither never no nobody nor not wasn't weren't won't wouldn't
kein keine nicht nie niemals
jamais pas
jamás nunca
""".split()

SPEAKER_PRONOUNS = """
i i've we we've
ich wir
avons j'ai
""".split()

REPORTING_VERBS = """
according alleged called claimed claims quoted reported said says shouted testified told tweeted wrote yelled
behauptete nannte sagte schrieb
dit déclaré selon écrit
dijo escribió llamó según
""".split()
