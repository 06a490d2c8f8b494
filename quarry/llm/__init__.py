"""Jobs that prepare documents for language-model training: duplicates, licences, personal
data, language, tokens, packing, scoring and nearest neighbours."""
