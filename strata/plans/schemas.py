"""Column contracts of the silver and gold tables (DDL strings, in table order)."""

MONEY = "decimal(18,2)"

SILVER = {
    "silver_fx_daily": "data_cotacao date, cotacao_compra decimal(18,4), ingestion_datetime timestamp",
    "silver_movies": ("id_filme int, titulo string, titulo_original string, data_lancamento date, "
                      "ano_lancamento int, duracao_minutos int, idioma_original string, "
                      "status_filme string, sinopse string, frase_divulgacao string, "
                      "ingestion_datetime timestamp"),
    "silver_financials": (f"id_filme int, orcamento_usd {MONEY}, receita_usd {MONEY}, orcamento_brl {MONEY}, "
                          f"receita_brl {MONEY}, lucro_usd {MONEY}, lucro_brl {MONEY}, "
                          f"margem_lucro_percentual {MONEY}, ingestion_datetime timestamp"),
    "silver_engagement": ("id_filme int, popularidade double, nota_media_tmdb double, qtd_votos_tmdb int, "
                          "nota_media_imdb double, qtd_votos_imdb int, ingestion_datetime timestamp"),
    "silver_reviews": ("id_filme int, nome_usuario string, nota_usuario double, comentario_usuario string, "
                       "ingestion_datetime timestamp"),
    "silver_genres": "id_filme int, nome_genero string, ingestion_datetime timestamp",
    "silver_entities": "id_filme int, nome_entidade string, tipo_entidade string, ingestion_datetime timestamp",
}

GOLD = {
    "dim_movies": ("sk_movie_id bigint, id_filme string, titulo string, data_lancamento date, "
                   "ano_lancamento int, duracao_minutos int, idioma_original string, status_filme string, "
                   "sinopse string, ingestion_datetime timestamp"),
    "dim_genres": "sk_genre_id bigint, nome_genero string, ingestion_datetime timestamp",
    "dim_people": "sk_person_id bigint, nome_pessoa string, tipo_pessoa string, ingestion_datetime timestamp",
    "dim_companies": "sk_company_id bigint, nome_produtora string, ingestion_datetime timestamp",
    "dim_reviews": ("sk_review_id bigint, sk_movie_id bigint, qtd_avaliacoes_usuarios int, "
                    "nota_media_usuarios double, ingestion_datetime timestamp"),
    "bridge_movie_genre": "sk_movie_id bigint, sk_genre_id bigint, ingestion_datetime timestamp",
    "bridge_movie_person": "sk_movie_id bigint, sk_person_id bigint, ingestion_datetime timestamp",
    "bridge_movie_company": "sk_movie_id bigint, sk_company_id bigint, ingestion_datetime timestamp",
    "fact_performance": (f"sk_movie_id bigint, orcamento_usd {MONEY}, receita_usd {MONEY}, lucro_usd {MONEY}, "
                         f"orcamento_brl {MONEY}, receita_brl {MONEY}, lucro_brl {MONEY}, "
                         "popularidade double, nota_media_tmdb double, qtd_votos_tmdb int, "
                         "nota_media_imdb double, qtd_votos_imdb int, ingestion_datetime timestamp"),
    "context_documents": ("movie_id string, title string, llm_context_document string, "
                          "ingestion_datetime timestamp"),
}
