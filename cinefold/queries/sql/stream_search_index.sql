WITH corpus AS {{load_raw_documents}}
FROM {{corpus_postings}}
