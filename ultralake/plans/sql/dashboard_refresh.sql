WITH {{marts}},
shown AS (FROM marts),
{{panels}}
