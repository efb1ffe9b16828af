"""Score bands and contradicting business types against the jobs they summarise."""

from collections import Counter

from clientlens.plans import affluence, classification


def test_score_bands_count_every_scored_customer(spark, sf_dir):
    found = affluence.affluence_score_distribution(spark, sf_dir).collect()
    scores = [r.affl_score for r in affluence.score_latest_affluence(spark, sf_dir).collect()]
    low = [min(int(round(s * 10, 6)), 9) for s in scores]
    bands = Counter()
    for r in found:
        bands[r.score_band] += r.customers
    assert bands == Counter(f"0.{n}-{(n + 1) / 10:.1f}" for n in low)


def test_overlap_rows_contradict_each_other(spark, sf_dir):
    phones = {r.MobilePhone: r.Business2 for r in classification.business_by_phone(spark, sf_dir).collect()}
    rows = classification.business_contact_overlap(spark, sf_dir).collect()
    assert len({(r.CustomerID, r.EmailAddress, r.MobilePhone) for r in rows}) == len(rows)
    for r in rows:
        assert r.phone_business == phones[r.MobilePhone] != r.email_business is not None
