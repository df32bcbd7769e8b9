-- The correlation of every two series of one category, by brute force.
WITH vectors AS $yearly_vectors
SELECT category, own.fund, other.fund AS peer_fund,
    list_cosine_similarity(own.centred, other.centred) AS correlation
FROM vectors own JOIN vectors other USING (category)
