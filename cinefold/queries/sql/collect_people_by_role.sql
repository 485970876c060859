SELECT id, directors, actors, writers FROM {{build_documents}}
