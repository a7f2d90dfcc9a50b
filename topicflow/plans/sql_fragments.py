"""DuckDB SQL fragments shared by the check SQL of the jobs.

The check SQL states, independently of Spark, what a job returns. It
runs over views named after the input tables (posts, new_posts, accounts,
categories, stop_words). DuckDB lower-cases the dotted capital I without
its combining dot, so the fragments spell that one mapping out to match
the locale-independent Unicode lower case the jobs use.
"""

from __future__ import annotations


def lowered(col: str) -> str:
    """Unicode lower case with dotted capital I giving i plus U+0307."""
    return f"lower(replace({col}, 'İ', 'i' || chr(775)))"


def ascii_tokens(col: str) -> str:
    return f"regexp_extract_all(regexp_replace({lowered(col)}, '[0-9]', '', 'g'), '[a-z_]+')"


def unicode_tokens(col: str) -> str:
    return (f"regexp_extract_all(regexp_replace({lowered(col)}, '[0-9]', '', 'g'), "
            f"'[\\p{{L}}\\p{{M}}_]+')")


def ascii_terms(col: str) -> str:
    """Terms of the ascii profile; needs ``sw.words`` from :data:`EN_STOP_WORDS`."""
    return f"list_filter({ascii_tokens(col)}, lambda t: not list_contains(sw.words, t))"


# One-row relations with the stop words of a profile, to cross with a row source.
EN_STOP_WORDS = "(select list(word) as words from stop_words where lang = 'en') sw"
EN_TR_STOP_WORDS = "(select list(word) as words from stop_words where lang in ('en', 'tr')) sw"


def code_of(label: str) -> str:
    """Topic code of a raw label: exact match on a name with a non-zero code, else 0."""
    return (f"coalesce((select c.code from categories c where c.code <> 0 "
            f"and c.name = {label}), 0)::int")


def name_of(code: str) -> str:
    """Dictionary name of a code, else 'other'; pass a column qualified by its relation."""
    return f"coalesce((select cn.name from categories cn where cn.code = {code}), 'other')"


def split_bucket(col: str, seed: int = 42) -> str:
    return f"((('0x' || substr(md5('{seed}:' || {col}), 1, 8))::bigint) % 100)::int"


def utc_date(col: str) -> str:
    return f"({col} at time zone 'UTC')::date"


# Labelled rows with a row number (rid), code, bucket, side and ascii terms.
LABELLED_TERMS = f"""
select row_number() over (order by p.post_id, p.account_id, p.posted_at, p.collected_at,
                                 p.media_type, p.location, p.caption, p.label) as rid, p.post_id, p.account_id, p.caption,
       {code_of('p.label')} as code,
       {split_bucket('p.caption')} as bucket,
       case when {split_bucket('p.caption')} < 80 then 'train' else 'test' end as side,
       {ascii_terms('p.caption')} as terms
from posts p cross join {EN_STOP_WORDS}
where p.caption is not null and p.label is not null
"""

# Vocabulary of the training side: term, term_index, term_count, doc_freq, idf.
VOCABULARY = f"""
with lt as ({LABELLED_TERMS}),
tr as (select * from lt where side = 'train'),
n as (select count(*) as n_docs from tr),
occ as (select rid, unnest(terms) as term from tr),
stats as (select term, count(*) as term_count, count(distinct rid) as doc_freq
          from occ group by term),
ranked as (select term, (row_number() over (order by term_count desc, term) - 1)::int
                  as term_index, term_count, doc_freq from stats)
select term, term_index, term_count, doc_freq,
       ln((n.n_docs + 1.0) / (doc_freq + 1.0)) as idf
from ranked cross join n where term_index < 262144
"""

# Per labelled row and known term: rid, post_id, side, code, term_index, count, weight.
LABELLED_ENTRIES = f"""
with lt as ({LABELLED_TERMS}), v as ({VOCABULARY}),
occ as (select rid, post_id, side, code, unnest(terms) as term from lt),
cnt as (select rid, post_id, side, code, term, count(*) as count from occ
        group by rid, post_id, side, code, term)
select cnt.rid, cnt.post_id, cnt.side, cnt.code, v.term_index, cnt.count,
       cnt.count * v.idf as weight
from cnt join v on cnt.term = v.term
"""

# Naive Bayes scores of the test rows: rid, post_id, code, predicted_code, probability.
NAIVE_BAYES_TEST = f"""
with lt as ({LABELLED_TERMS}), e as ({LABELLED_ENTRIES}), v as ({VOCABULARY}),
tr as (select * from lt where side = 'train'),
classes as (select code, count(*) as n_code from tr group by code),
dims as (select (select count(*) from tr) as n_train, (select count(*) from classes) as k,
                (select count(*) from v) as n_terms),
s as (select code, term_index, sum(weight) as s from e where side = 'train'
      group by code, term_index),
tot as (select code, sum(s) as s_total from s group by code),
theta as (select c.code, v.term_index,
                 ln((coalesce(s.s, 0) + 1.0) / (coalesce(tot.s_total, 0) + dims.n_terms)) as theta
          from classes c cross join v cross join dims
          left join s on s.code = c.code and s.term_index = v.term_index
          left join tot on tot.code = c.code),
prior as (select c.code, ln((c.n_code + 1.0) / (dims.n_train + dims.k)) as prior
          from classes c cross join dims),
te as (select rid, post_id, code from lt where side = 'test'),
ev as (select e.rid, t.code, sum(e.weight * t.theta) as evidence
       from e join theta t on t.term_index = e.term_index
       where e.side = 'test' group by e.rid, t.code),
score as (select te.rid, te.post_id, te.code as true_code, p.code,
                 p.prior + coalesce(ev.evidence, 0) as score
          from te cross join prior p left join ev on ev.rid = te.rid and ev.code = p.code),
best as (select rid, post_id, true_code, code, score,
                row_number() over (partition by rid order by score desc, code) as r,
                max(score) over (partition by rid) as top
         from score),
norm as (select rid, sum(exp(score - top)) as z from best group by rid)
select b.rid, b.post_id, b.true_code, b.code as predicted_code, 1.0 / n.z as probability
from best b join norm n on n.rid = b.rid where b.r = 1
"""
