"""Fixed vocabularies, labels, templates and table names of the movie pipeline."""

# The closed list of canonical genre names (matched case-sensitively).
GENRES = ("Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama", "Family",
          "Fantasy", "History", "Horror", "Music", "Mystery", "Romance", "Science Fiction",
          "TV Movie", "Thriller", "War", "Western")

# Credit list columns and the role label each one carries.
CREDIT_ROLES = {"cast": "Ator", "directors": "Diretor", "writers": "Roteirista",
                "production_companies": "Produtora"}
PERSON_ROLES = ("Ator", "Diretor", "Roteirista")
COMPANY_ROLE = "Produtora"
ACTOR, DIRECTOR = "Ator", "Diretor"

# Release status after normalisation -> Portuguese label; anything else is the fallback.
STATUS_LABELS = {
    "RELEASED": "Lançado",
    "POST PRODUCTION": "Pós-Produção",
    "IN PRODUCTION": "Em Produção",
    "PLANNED": "Planejado",
    "RUMORED": "Rumores",
    "CANCELED": "Cancelado",
}
STATUS_FALLBACK = "Não Informado"
RELEASED = "Lançado"

# Default user-review comment when none was written.
NO_COMMENT = "Sem comentário"

# Retrieval document template and the fallback text of each slot.
DOCUMENT_TEMPLATE = ("O filme {title}, lançado no ano de {year}, faturou {revenue} e teve um custo de "
                     "{budget}. Estrelado por {actors} e dirigido por {directors}, o filme possui a "
                     "seguinte sinopse: {synopsis}")
FALLBACK_TITLE = "Título não informado"
FALLBACK_YEAR = "ano não informado"
FALLBACK_MONEY = "valor não informado"
FALLBACK_ACTORS = "elenco não informado"
FALLBACK_DIRECTORS = "diretor não informado"
FALLBACK_SYNOPSIS = "Sinopse não disponível."
MAX_DOCUMENT_ACTORS = 5

# Trailing windows (months) of the two recent-activity questions.
ACTOR_WINDOW_MONTHS = 24
COMPANY_WINDOW_MONTHS = 60

# Stored table names per layer.
SILVER_TABLES = {
    "silver_fx_daily": "tb_cotacao_dolar",
    "silver_movies": "tb_info_filmes",
    "silver_financials": "tb_financeiro_filmes",
    "silver_engagement": "tb_metricas_engajamento",
    "silver_reviews": "tb_avaliacoes_usuarios",
    "silver_genres": "tb_generos",
    "silver_entities": "tb_pessoas_empresas",
}
GOLD_TABLES = {
    "dim_movies": "dim_movies",
    "dim_genres": "dim_genres",
    "dim_people": "dim_people",
    "dim_companies": "dim_companies",
    "dim_reviews": "dim_reviews",
    "bridge_movie_genre": "bridge_movie_genre",
    "bridge_movie_person": "bridge_movie_person",
    "bridge_movie_company": "bridge_movie_company",
    "fact_performance": "fact_movies_performance",
    "context_documents": "gold_genai_movies_context",
}
RAW_TABLES = ("movies_info", "movies_financials", "movies_metrics", "credits_tags", "movie_reviews",
              "usd_quotes")
QUALITY_LOG_TABLE = "tb_data_quality_log"
HISTORY_TABLE = "tb_historico_filmes"
