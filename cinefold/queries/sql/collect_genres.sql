SELECT id, genres FROM {{build_documents}}
