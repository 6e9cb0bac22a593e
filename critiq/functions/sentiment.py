"""Word lists and constants of the lexicon sentiment scorer.

The scorer follows the rule-based valence method of Hutto and Gilbert (VADER,
ICWSM 2014): sum the lexicon valence of the words of a text, adjusted for
intensifiers, negation, capitals, contrast and punctuation, and squash the sum
into [-1, 1].  The word lists below are a shortened form of those published with
VADER (C.J. Hutto, MIT licence).
"""

from __future__ import annotations

# Increments of the method (from the published description).
BOOST = 0.293
CAPS_BOOST = 0.733
NEGATION_SCALE = -0.74
EXCLAMATION_BOOST = 0.292
QUESTION_BOOST = 0.18
QUESTION_CAP = 0.96
NORMALISER = 15.0
BEFORE_BUT = 0.5
AFTER_BUT = 1.5
# Weight of an intensifier one, two and three words before the scored word.
DISTANCE_WEIGHTS = (1.0, 0.95, 0.9)

# Intensifiers that strengthen the next sentiment word.
BOOSTERS = (
    "absolutely amazingly awfully completely considerably decidedly deeply enormously entirely "
    "especially exceptionally extremely fabulously fully greatly highly hugely incredibly intensely "
    "majorly more most particularly purely quite really remarkably so substantially thoroughly "
    "totally tremendously unbelievably unusually utterly very"
).split()

# Words that weaken the next sentiment word.
DAMPENERS = (
    "almost barely hardly kinda less little marginally occasionally partly scarcely slightly somewhat"
).split()

# Negations; any word ending in "n't" negates as well.
NEGATIONS = (
    "not no never none nobody nothing neither nor nowhere cannot without aint arent cant couldnt "
    "didnt doesnt dont hadnt hasnt havent isnt mightnt mustnt neednt shant shouldnt wasnt werent "
    "wont wouldnt"
).split()
