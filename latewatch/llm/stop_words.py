"""Stop words for several languages. They are frequent in prose but rare in boilerplate such as menus and labels."""

ENGLISH = frozenset(
    "a about after all also an and any are as at be been but by can for from had has have he her his if in into is it "
    "its may more no not of on one or our she so such than that the their there these they this to was we were what "
    "when which who will with would you your".split()
)
_OTHER_LANGUAGES = {
    "Dutch": "aan als bij dat de die een en het in is maar met niet om ook op te van voor zijn",
    "French": "à au aux avec ce dans de des du elle en est et il la le les mais ne on ou par pas plus pour que qui se "
    "son sont sur un une",
    "German": "als am an auch auf aus bei das dass dem den der des die ein eine er es für im in ist mit nach nicht "
    "sich sie sind und von wie zu",
    "Italian": "a al che con da del della di e è gli il in la le non per si sono un una",
    "Portuguese": "a ao as com como da das de do dos e é em mais na não no o os para por que se um uma",
    "Spanish": "a al como con de del el en es la las lo los más no para pero por que se su un una y",
}
STOP_WORDS = ENGLISH.union(*(words.split() for words in _OTHER_LANGUAGES.values()))
