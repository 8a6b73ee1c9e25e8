"""Stop words, whose density distinguishes prose from menus, lists and junk text."""

# The most common articles, pronouns, prepositions, conjunctions and auxiliaries per language.
_STOP_WORDS_BY_LANGUAGE = {
    "de": "aber als am an auch auf aus bei das dass dem den der des die ein eine einen er es für "
    "hat ich im in ist mit nach nicht sich sie sind und von war wie wird zu",
    "en": "a an and are as at be been but by for from had has have he his i in is it not of on or "
    "she that the their they this to was we were which will with you",
    "es": "a al como con de del el en es la las le lo los más no para pero por que se su un una y",
    "fr": "à au aux avec ce dans de des du elle en est et il la le les ne nous par pas plus pour "
    "que qui se sont sur un une vous",
    "it": "che con da del della di e è gli il in la le non per si sono un una",
    "nl": "dat de die een en het in is met niet op te van voor zijn",
    "pt": "a ao as com da de do dos e é em na não no o os para por que se um uma",
}

STOP_WORDS = frozenset(" ".join(_STOP_WORDS_BY_LANGUAGE.values()).split())
